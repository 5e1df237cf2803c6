WITH dl AS (SELECT line_no, _source_file, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(_c0, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS v, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(_c1, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS code, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(_c2, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS label FROM code_dictionary),
df AS (SELECT * FROM dl WHERE code IS DISTINCT FROM 'Código'),
db AS (SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY _source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS variable FROM df),
pairs AS (SELECT variable, code, arg_max(label, line_no) AS label FROM db
          WHERE variable IS NOT NULL AND code IS NOT NULL AND label IS NOT NULL GROUP BY variable, code),
d AS (SELECT *, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(sexo, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS sx FROM (SELECT DISTINCT * FROM death_records)),
x AS (SELECT CASE lower(coalesce(c_s.label, sx)) WHEN 'hombre' THEN 'Hombre' WHEN 'mujer' THEN 'Mujer' ELSE 'Desconocido' END AS sexo FROM d
  LEFT JOIN (SELECT code, label FROM pairs WHERE starts_with(variable, 'Sexo')) AS c_s ON sx = c_s.code)
SELECT sexo, sexo = 'Hombre' AS es_masculino, sexo = 'Mujer' AS es_femenino, false AS es_total, sexo = 'Desconocido' AS es_desconocido, count(*) AS deaths FROM x GROUP BY sexo

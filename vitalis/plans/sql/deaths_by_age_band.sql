WITH dl AS (SELECT line_no, _source_file, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(_c0, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS v, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(_c1, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS code, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(_c2, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS label FROM code_dictionary),
df AS (SELECT * FROM dl WHERE code IS DISTINCT FROM 'Código'),
db AS (SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY _source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS variable FROM df),
pairs AS (SELECT variable, code, arg_max(label, line_no) AS label FROM db
          WHERE variable IS NOT NULL AND code IS NOT NULL AND label IS NOT NULL GROUP BY variable, code),
d AS (SELECT *, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(perdif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS pu, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(edadif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS ed FROM (SELECT DISTINCT * FROM death_records)),
u AS (SELECT coalesce(c_u.label, pu) AS unit, ed FROM d LEFT JOIN (SELECT code, label FROM pairs WHERE starts_with(variable, 'Periodo de edad')) AS c_u ON pu = c_u.code),
a AS (SELECT CASE WHEN contains(lower(unit), 'mes') THEN 0 WHEN TRY_CAST(ed AS INTEGER) BETWEEN 0 AND 120 THEN TRY_CAST(ed AS INTEGER) END AS age FROM u),
b AS (SELECT CASE WHEN age IS NULL THEN 98 WHEN age = 0 THEN 1 WHEN age <= 4 THEN 2 WHEN age <= 84 THEN 3 + (age - 5) // 5 ELSE 19 END AS id_etario FROM a)
SELECT id_etario::INTEGER AS id_etario, CASE WHEN id_etario = 98 THEN 'No especificado' WHEN id_etario <= 4 THEN 'Niñez' WHEN id_etario <= 7 THEN 'Juventud'
  WHEN id_etario <= 14 THEN 'Adultez' ELSE 'Vejez' END AS categoria_etaria, count(*) AS deaths FROM b GROUP BY id_etario

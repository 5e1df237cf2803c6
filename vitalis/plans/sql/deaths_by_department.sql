WITH dl AS (SELECT line_no, _source_file, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(_c0, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS v, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(_c1, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS code, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(_c2, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS label FROM code_dictionary),
df AS (SELECT * FROM dl WHERE code IS DISTINCT FROM 'Código'),
db AS (SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY _source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS variable FROM df),
pairs AS (SELECT variable, code, arg_max(label, line_no) AS label FROM db
          WHERE variable IS NOT NULL AND code IS NOT NULL AND label IS NOT NULL GROUP BY variable, code),
d AS (SELECT *, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(depocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS dep FROM (SELECT DISTINCT * FROM death_records)),
x AS (SELECT coalesce(l_d, m_d, dep) AS department FROM d
LEFT JOIN (SELECT code AS c_d, label AS l_d FROM pairs WHERE starts_with(variable, 'Departamento de ocurrencia')) ON dep = c_d
LEFT JOIN (SELECT lower(label) AS k_d, min(label) AS m_d FROM pairs WHERE starts_with(variable, 'Departamento de ocurrencia') GROUP BY 1) ON lower(dep) = k_d
)
SELECT department, count(*) AS deaths FROM x GROUP BY department ORDER BY deaths DESC, department ASC NULLS LAST LIMIT 22

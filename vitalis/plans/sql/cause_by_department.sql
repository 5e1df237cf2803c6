WITH dl AS (SELECT line_no, _source_file, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(_c0, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS v, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(_c1, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS code, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(_c2, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS label FROM code_dictionary),
df AS (SELECT * FROM dl WHERE code IS DISTINCT FROM 'Código'),
db AS (SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY _source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS variable FROM df),
pairs AS (SELECT variable, code, arg_max(label, line_no) AS label FROM db
          WHERE variable IS NOT NULL AND code IS NOT NULL AND label IS NOT NULL GROUP BY variable, code),
items AS (SELECT group_name, trim(unnest(string_split(icd_codes, ','))) AS item FROM cause_rules WHERE rule_kind = 'ranges'),
parts AS (SELECT group_name, string_split(item, '-') AS e FROM items),
ends AS (SELECT group_name, regexp_extract(e[1], '^\s*([A-Z])([0-9]{2})', 1) AS l1, regexp_extract(e[1], '^\s*([A-Z])([0-9]{2})', 2) AS n1,
                regexp_extract(coalesce(e[2], e[1]), '^\s*([A-Z])([0-9]{2})', 1) AS l2, regexp_extract(coalesce(e[2], e[1]), '^\s*([A-Z])([0-9]{2})', 2) AS n2,
                len(e) AS np FROM parts),
spans AS (SELECT group_name, (ascii(l1) - 65) * 100 + n1::INTEGER AS lo, (ascii(l2) - 65) * 100 + n2::INTEGER AS hi
          FROM ends WHERE l1 <> '' AND l2 <> '' AND np <= 2),
covered AS (SELECT group_name, chr((65 + o // 100)::INTEGER) || lpad((o % 100)::VARCHAR, 2, '0') AS icd3
            FROM spans, range(lo, hi + 1) AS t(o) WHERE lo <= hi),
single AS (SELECT icd3, min(group_name) AS group_name FROM covered GROUP BY icd3 HAVING count(DISTINCT group_name) = 1),
ovr AS (SELECT upper(trim(icd_codes)) AS icd3, max(group_name) AS og FROM cause_rules WHERE rule_kind = 'override' GROUP BY 1),
grp AS (SELECT group_name, min(gbd_code) AS gbd_code, min(gbd_id) AS gbd_id FROM cause_rules WHERE rule_kind IN ('ranges', 'override') GROUP BY 1),
xw AS (SELECT icd3, coalesce(og, group_name) AS group_name FROM single FULL OUTER JOIN ovr USING (icd3)),
xwalk AS (SELECT icd3, xw.group_name AS gbd_nombre, gbd_code, gbd_id FROM xw LEFT JOIN grp USING (group_name)),
names AS (SELECT upper(trim(icd_codes)) AS icd3, max(group_name) AS name_only FROM cause_rules WHERE rule_kind = 'name_only' GROUP BY 1),
groups AS (SELECT icd3, coalesce(gbd_nombre, name_only) AS gbd_nombre, gbd_code, gbd_id FROM xwalk FULL OUTER JOIN names USING (icd3)),
d0 AS (SELECT DISTINCT * FROM death_records),
d1 AS (SELECT *, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(anoocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS ano_c, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(mesocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS mes_c, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(depocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS dep_c, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(sexo, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS sx_c, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(perdif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS pu_c, NULLIF(regexp_replace(trim(regexp_replace(regexp_replace(edadif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')), '^(?i:ignorado)$', ''), '') AS ed_c, CASE WHEN regexp_full_match(upper(trim(caudef)), '[A-Z][0-9]{2}[A-Z0-9]?') THEN upper(trim(caudef)) END AS cause_code FROM d0),
d2 AS (SELECT *, CASE WHEN TRY_CAST(ano_c AS INTEGER) BETWEEN 1900 AND 2030 THEN TRY_CAST(ano_c AS INTEGER) END AS year, COALESCE(NULLIF(list_position(['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'], lower(mes_c)), 0), CASE WHEN regexp_full_match(mes_c, '0?([1-9]|1[0-2])') THEN TRY_CAST(mes_c AS INTEGER) END) AS month FROM d1),
dep_codes AS (SELECT code, label FROM pairs WHERE starts_with(variable, 'Departamento de ocurrencia')),
dep_labels AS (SELECT lower(label) AS k, min(label) AS m FROM pairs WHERE starts_with(variable, 'Departamento de ocurrencia') GROUP BY 1),
sex_codes AS (SELECT code, label FROM pairs WHERE starts_with(variable, 'Sexo')),
unit_codes AS (SELECT code, label FROM pairs WHERE starts_with(variable, 'Periodo de edad')),
d3 AS (SELECT d2.*, coalesce(dc.label, dl.m, dep_c) AS department,
  CASE lower(coalesce(sc.label, sx_c)) WHEN 'hombre' THEN 'Hombre' WHEN 'mujer' THEN 'Mujer' ELSE 'Desconocido' END AS sexo_h,
  coalesce(uc.label, pu_c) AS unit FROM d2
  LEFT JOIN dep_codes dc ON dep_c = dc.code LEFT JOIN dep_labels dl ON lower(dep_c) = dl.k
  LEFT JOIN sex_codes sc ON sx_c = sc.code LEFT JOIN unit_codes uc ON pu_c = uc.code),
d4 AS (SELECT *, CASE WHEN contains(lower(unit), 'mes') THEN 0 WHEN TRY_CAST(ed_c AS INTEGER) BETWEEN 0 AND 120 THEN TRY_CAST(ed_c AS INTEGER) END AS age FROM d3),
d5 AS (SELECT *, CASE WHEN age IS NULL THEN 98 WHEN age = 0 THEN 1 WHEN age <= 4 THEN 2 WHEN age <= 84 THEN 3 + (age - 5) // 5 ELSE 19 END AS id_etario FROM d4),
deaths AS (SELECT d5.*, CASE WHEN id_etario = 98 THEN 'No especificado' WHEN id_etario <= 4 THEN 'Niñez' WHEN id_etario <= 7 THEN 'Juventud'
  WHEN id_etario <= 14 THEN 'Adultez' ELSE 'Vejez' END AS categoria_etaria, g.gbd_code, g.gbd_nombre FROM d5 LEFT JOIN groups g ON left(cause_code, 3) = g.icd3)
SELECT gbd_nombre, department, count(*) AS deaths FROM deaths GROUP BY ALL

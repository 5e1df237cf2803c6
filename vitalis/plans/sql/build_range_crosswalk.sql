WITH items AS (SELECT group_name, trim(unnest(string_split(icd_codes, ','))) AS item FROM cause_rules WHERE rule_kind = 'ranges'),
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
groups AS (SELECT icd3, coalesce(gbd_nombre, name_only) AS gbd_nombre, gbd_code, gbd_id FROM xwalk FULL OUTER JOIN names USING (icd3))
SELECT icd3, gbd_nombre, gbd_code, gbd_id FROM xwalk

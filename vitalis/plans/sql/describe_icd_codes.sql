WITH r AS (SELECT line_no, trim(_c0) AS cie10_code, trim(regexp_replace(_c1, '\s+', ' ', 'g')) AS d FROM icd_names)
SELECT cie10_code, arg_max(d, line_no) AS cie10_nombre FROM r
WHERE regexp_full_match(cie10_code, '[A-Z][0-9]{2}[A-Z0-9]?') AND d <> '' GROUP BY cie10_code

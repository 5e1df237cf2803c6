WITH w AS (SELECT trim(codigo) AS codigo, count(*) AS rows FROM wide_counts WHERE trim(codigo) IS NOT NULL GROUP BY 1)
SELECT w.codigo, rows, CASE WHEN regexp_full_match(w.codigo, '[0-9]{3}-[0-9]{3}') OR w.codigo = '095' OR starts_with(w.codigo, 'U00-') THEN 'grupo' ELSE 'simple' END AS nivel,
  CASE WHEN regexp_full_match(cie10_rango, '[A-Z][0-9]{2}[A-Z0-9]?') THEN cie10_rango END AS cie10_code, gbd_code, gbd_nombre
FROM w LEFT JOIN short_list s ON w.codigo = s.codigo

WITH years AS (SELECT range::INTEGER AS year FROM range(2015, 2025)),
got AS (SELECT anio AS year, count(DISTINCT _source_file) AS files, count(*) AS rows FROM death_records GROUP BY anio)
SELECT years.year, COALESCE(files, 0) AS files, COALESCE(rows, 0) AS rows, COALESCE(files, 0) = 0 AS missing
FROM years LEFT JOIN got USING (year)

WITH f AS (SELECT DISTINCT * FROM gbd_estimates
  WHERE trim(measure) = 'Deaths' AND trim(metric) = 'Number' AND trim(sex) = 'Both' AND trim(age) = 'All ages'
    AND trim(location) IN ('Guatemala', 'Honduras', 'El Salvador', 'Nicaragua', 'Costa Rica', 'Panama', 'Panamá')
    AND TRY_CAST(trim(year) AS INTEGER) BETWEEN 1990 AND 2023
    AND TRY_CAST(trim(val) AS DOUBLE) >= 0 AND NOT isnan(TRY_CAST(trim(val) AS DOUBLE)))
SELECT TRY_CAST(trim(year) AS INTEGER) AS anio, trim(location) AS pais, sum(TRY_CAST(trim(val) AS DOUBLE)) AS valor
FROM f GROUP BY ALL

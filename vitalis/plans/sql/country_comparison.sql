WITH f AS (SELECT DISTINCT * FROM gbd_estimates
  WHERE trim(measure) = 'Deaths' AND trim(metric) = 'Number' AND trim(sex) = 'Both' AND trim(age) = 'All ages'
    AND trim(location) IN ('Guatemala', 'Honduras', 'El Salvador', 'Nicaragua', 'Costa Rica', 'Panama', 'Panamá') AND TRY_CAST(trim(year) AS INTEGER) BETWEEN 1990 AND 2023
    AND CASE WHEN TRY_CAST(trim(val) AS DOUBLE) >= 0 AND NOT isnan(TRY_CAST(trim(val) AS DOUBLE)) THEN TRY_CAST(trim(val) AS DOUBLE) END IS NOT NULL),
t AS (SELECT TRY_CAST(trim(year) AS INTEGER) AS anio, trim(location) AS pais, sum(CASE WHEN TRY_CAST(trim(val) AS DOUBLE) >= 0 AND NOT isnan(TRY_CAST(trim(val) AS DOUBLE)) THEN TRY_CAST(trim(val) AS DOUBLE) END) AS valor FROM f GROUP BY ALL),
p AS (SELECT pais, sum(valor) AS total, coalesce(sum(valor) FILTER (WHERE anio BETWEEN 2015 AND 2019), 0) AS pre,
       coalesce(sum(valor) FILTER (WHERE anio BETWEEN 2020 AND 2023), 0) AS post FROM t GROUP BY pais)
SELECT pais, total, total / sum(total) OVER () AS share, pre, post, post - pre AS abs_change,
       CASE WHEN pre = 0 THEN NULL ELSE (post - pre) / pre * 100 END AS pct_change FROM p

WITH n AS (SELECT trim(regexp_replace(trim(measure), '\s*\([^()]*\)$', '')) AS measure, trim(metric) AS metric,
  CASE WHEN TRY_CAST(trim(val) AS DOUBLE) >= 0 AND NOT isnan(TRY_CAST(trim(val) AS DOUBLE)) THEN TRY_CAST(trim(val) AS DOUBLE) END AS v,
  CASE WHEN TRY_CAST(trim(lower) AS DOUBLE) >= 0 AND NOT isnan(TRY_CAST(trim(lower) AS DOUBLE)) THEN TRY_CAST(trim(lower) AS DOUBLE) END AS lo,
  CASE WHEN TRY_CAST(trim(upper) AS DOUBLE) >= 0 AND NOT isnan(TRY_CAST(trim(upper) AS DOUBLE)) THEN TRY_CAST(trim(upper) AS DOUBLE) END AS hi
  FROM gbd_estimates)
SELECT measure, metric, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS val_null,
       count(*) FILTER (WHERE v IS NOT NULL AND lo > v) AS lower_nulled, count(*) FILTER (WHERE v IS NOT NULL AND hi < v) AS upper_nulled
FROM n GROUP BY ALL

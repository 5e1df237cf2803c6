WITH s AS (SELECT trim(metric) AS metrica, trim(regexp_replace(trim(measure), '\s*\([^()]*\)$', '')) AS medida FROM gbd_estimates
  WHERE trim(location) IN ('Guatemala', 'Honduras', 'El Salvador', 'Nicaragua', 'Costa Rica', 'Panama', 'Panamá') AND TRY_CAST(trim(year) AS INTEGER) BETWEEN 1990 AND 2023 AND CASE WHEN TRY_CAST(trim(val) AS DOUBLE) >= 0 AND NOT isnan(TRY_CAST(trim(val) AS DOUBLE)) THEN TRY_CAST(trim(val) AS DOUBLE) END IS NOT NULL),
p AS (SELECT DISTINCT metrica, medida FROM s WHERE metrica IN ('Number', 'Percent', 'Rate')
      AND medida IN ('Deaths', 'DALYs', 'YLLs', 'YLDs', 'Prevalence', 'Incidence'))
SELECT (row_number() OVER (ORDER BY metrica, medida))::INTEGER AS id_ihme_perfil, metrica, medida FROM p
UNION ALL SELECT -1, 'Desconocido', 'Desconocido'

SELECT 'GTM' AS pais_iso3, anio, defunciones, _source AS source_table FROM (
  SELECT DISTINCT CASE WHEN year BETWEEN 2000 AND 2030 THEN year END AS anio,
         CASE WHEN total_deaths >= 0 THEN total_deaths END AS defunciones, source, _source FROM annual_totals)

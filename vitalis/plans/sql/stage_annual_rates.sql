SELECT 'GTM' AS pais_iso3, anio, tasa_por_100k, _source AS source_table FROM (
  SELECT DISTINCT CASE WHEN mortality_rate_per_1000 >= 0 AND NOT isnan(mortality_rate_per_1000) THEN mortality_rate_per_1000 * 100 END AS tasa_por_100k,
         CASE WHEN year BETWEEN 2000 AND 2020 THEN year END AS anio, source, _source FROM annual_rates)

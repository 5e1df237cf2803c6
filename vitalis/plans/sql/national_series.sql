WITH t AS (SELECT year AS anio, max(CASE WHEN total_deaths >= 0 THEN total_deaths END) AS defunciones
           FROM annual_totals WHERE year BETWEEN 2000 AND 2030 GROUP BY year),
r AS (SELECT year AS anio, max(CASE WHEN mortality_rate_per_1000 >= 0 AND NOT isnan(mortality_rate_per_1000) THEN mortality_rate_per_1000 * 100 END) AS tasa_por_100k
      FROM annual_rates WHERE year BETWEEN 2000 AND 2020 GROUP BY year)
SELECT anio, defunciones, tasa_por_100k FROM t FULL OUTER JOIN r USING (anio)

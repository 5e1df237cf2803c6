WITH d AS (SELECT DISTINCT * FROM death_records),
c AS (SELECT anio, CASE WHEN lower(trim(regexp_replace(regexp_replace(anoocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g'))) IN ('', 'ignorado') THEN NULL ELSE trim(regexp_replace(regexp_replace(anoocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) END AS occ_c, CASE WHEN lower(trim(regexp_replace(regexp_replace(anoreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g'))) IN ('', 'ignorado') THEN NULL ELSE trim(regexp_replace(regexp_replace(anoreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) END AS reg_c FROM d),
y AS (SELECT anio, CASE WHEN TRY_CAST(occ_c AS INTEGER) BETWEEN 1900 AND 2030 THEN TRY_CAST(occ_c AS INTEGER) END AS occ, CASE WHEN TRY_CAST(reg_c AS INTEGER) BETWEEN 1900 AND 2030 THEN TRY_CAST(reg_c AS INTEGER) END AS reg FROM c),
g AS (SELECT anio, reg - occ AS lag_years, count(*) AS deaths FROM y GROUP BY anio, reg - occ)
SELECT anio, lag_years, deaths, deaths / sum(deaths) OVER (PARTITION BY anio) AS share FROM g

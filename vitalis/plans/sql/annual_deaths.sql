WITH d AS (SELECT DISTINCT * FROM death_records),
c AS (SELECT *, CASE WHEN lower(trim(regexp_replace(regexp_replace(anoocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g'))) IN ('', 'ignorado') THEN NULL ELSE trim(regexp_replace(regexp_replace(anoocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) END AS anoocu_c, CASE WHEN lower(trim(regexp_replace(regexp_replace(mesocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g'))) IN ('', 'ignorado') THEN NULL ELSE trim(regexp_replace(regexp_replace(mesocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) END AS mesocu_c, CASE WHEN lower(trim(regexp_replace(regexp_replace(diaocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g'))) IN ('', 'ignorado') THEN NULL ELSE trim(regexp_replace(regexp_replace(diaocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) END AS diaocu_c FROM d),
y AS (SELECT *, CASE WHEN TRY_CAST(anoocu_c AS INTEGER) BETWEEN 1900 AND 2030 THEN TRY_CAST(anoocu_c AS INTEGER) END AS year, COALESCE(NULLIF(list_position(['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'], lower(mesocu_c)), 0), CASE WHEN regexp_full_match(mesocu_c, '0?([1-9]|1[0-2])') THEN TRY_CAST(mesocu_c AS INTEGER) END) AS month, CASE WHEN TRY_CAST(diaocu_c AS INTEGER) BETWEEN 1 AND 31 THEN TRY_CAST(diaocu_c AS INTEGER) END AS day FROM c)
SELECT year AS anio, make_date(year, 1, 1) AS fecha_anio,
       CASE WHEN year <= 2019 THEN 'Pre-COVID' ELSE 'COVID/Post' END AS periodo, count(*) AS deaths
FROM y WHERE year BETWEEN 2015 AND 2024 GROUP BY year

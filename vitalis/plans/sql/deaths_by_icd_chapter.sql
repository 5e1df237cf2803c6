WITH d AS (SELECT DISTINCT * FROM death_records),
c AS (SELECT *, CASE WHEN lower(trim(regexp_replace(regexp_replace(anoocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g'))) IN ('', 'ignorado') THEN NULL ELSE trim(regexp_replace(regexp_replace(anoocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) END AS anoocu_c, CASE WHEN lower(trim(regexp_replace(regexp_replace(mesocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g'))) IN ('', 'ignorado') THEN NULL ELSE trim(regexp_replace(regexp_replace(mesocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) END AS mesocu_c, CASE WHEN lower(trim(regexp_replace(regexp_replace(diaocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g'))) IN ('', 'ignorado') THEN NULL ELSE trim(regexp_replace(regexp_replace(diaocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) END AS diaocu_c FROM d),
y AS (SELECT *, CASE WHEN TRY_CAST(anoocu_c AS INTEGER) BETWEEN 1900 AND 2030 THEN TRY_CAST(anoocu_c AS INTEGER) END AS year, COALESCE(NULLIF(list_position(['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'], lower(mesocu_c)), 0), CASE WHEN regexp_full_match(mesocu_c, '0?([1-9]|1[0-2])') THEN TRY_CAST(mesocu_c AS INTEGER) END) AS month, CASE WHEN TRY_CAST(diaocu_c AS INTEGER) BETWEEN 1 AND 31 THEN TRY_CAST(diaocu_c AS INTEGER) END AS day FROM c)
, k AS (SELECT year, CASE WHEN regexp_full_match(upper(trim(caudef)), '[A-Z][0-9]{2}[A-Z0-9]?') THEN upper(trim(caudef)) END AS code FROM y)
SELECT year, CASE WHEN code LIKE 'U07%' THEN 'COVID-19'
                  WHEN left(code, 1) IN ('A', 'B') THEN 'Infecciosas'
                  WHEN left(code, 1) IN ('C', 'D') THEN 'Neoplasias'
                  WHEN left(code, 1) = 'E' THEN 'Endocrinas/Metabolicas'
                  WHEN left(code, 1) = 'I' THEN 'Circulatorias'
                  WHEN left(code, 1) = 'J' THEN 'Respiratorias'
                  WHEN left(code, 1) = 'K' THEN 'Digestivas'
                  WHEN left(code, 1) IN ('V', 'W', 'X', 'Y') THEN 'Causas externas'
                  ELSE 'Otras' END AS chapter, count(*) AS deaths
FROM k GROUP BY ALL

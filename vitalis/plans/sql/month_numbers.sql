WITH c AS (SELECT mesocu, CASE WHEN lower(trim(regexp_replace(regexp_replace(mesocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g'))) IN ('', 'ignorado') THEN NULL ELSE trim(regexp_replace(regexp_replace(mesocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) END AS m FROM death_records)
SELECT mesocu AS raw_value, COALESCE(NULLIF(list_position(['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'], lower(m)), 0), CASE WHEN regexp_full_match(m, '0?([1-9]|1[0-2])') THEN TRY_CAST(m AS INTEGER) END) AS month, count(*) AS rows FROM c GROUP BY mesocu, m

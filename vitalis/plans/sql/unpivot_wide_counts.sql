WITH w AS (SELECT * FROM wide_counts WHERE lower(trim(sexo)) IN ('hombres', 'mujeres')),
l AS (UNPIVOT (SELECT _source_file, anio, trim(codigo) AS codigo, CASE lower(trim(sexo)) WHEN 'hombres' THEN 'Hombres' ELSE 'Mujeres' END AS sexo,
               * EXCLUDE (_source_file, anio, codigo, sexo, _ingestion_timestamp, menores_de_5) FROM w)
      ON COLUMNS(* EXCLUDE (_source_file, anio, codigo, sexo)) INTO NAME band VALUE cell),
m AS (SELECT _source_file, CASE WHEN anio BETWEEN 1900 AND 2030 THEN anio END AS anio, codigo, sexo,
             CASE WHEN band = 'menores_de_1' THEN 1 WHEN band IN ('edad_1', 'edad_2', 'edad_3', 'edad_4', 'de_1_a_4') THEN 2
                  WHEN band = 'de_85_y_mas' THEN 19 WHEN band = 'no_especificada' THEN 98
                  ELSE 3 + (TRY_CAST(regexp_extract(band, 'de_([0-9]+)_a', 1) AS INTEGER) - 5) // 5 END AS id_etario,
             CASE WHEN trim(cell) IN ('', '-', '..') THEN NULL ELSE trunc(TRY_CAST(trim(cell) AS DOUBLE))::BIGINT END AS v FROM l)
SELECT _source_file, anio, codigo, sexo, id_etario::INTEGER AS id_etario, CASE WHEN sum(v) >= 0 THEN sum(v) END::BIGINT AS defunciones
FROM m GROUP BY ALL

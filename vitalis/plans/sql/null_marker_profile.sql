SELECT 'depreg' AS column_name, count(*) AS rows, count(*) FILTER (WHERE depreg IS NULL) AS nulls, count(*) FILTER (WHERE depreg IS NOT NULL AND regexp_replace(regexp_replace(depreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(depreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(depreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(depreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> depreg) AS padded FROM death_records
UNION ALL
SELECT 'mupreg' AS column_name, count(*) AS rows, count(*) FILTER (WHERE mupreg IS NULL) AS nulls, count(*) FILTER (WHERE mupreg IS NOT NULL AND regexp_replace(regexp_replace(mupreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(mupreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(mupreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(mupreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> mupreg) AS padded FROM death_records
UNION ALL
SELECT 'mesreg' AS column_name, count(*) AS rows, count(*) FILTER (WHERE mesreg IS NULL) AS nulls, count(*) FILTER (WHERE mesreg IS NOT NULL AND regexp_replace(regexp_replace(mesreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(mesreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(mesreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(mesreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> mesreg) AS padded FROM death_records
UNION ALL
SELECT 'anoreg' AS column_name, count(*) AS rows, count(*) FILTER (WHERE anoreg IS NULL) AS nulls, count(*) FILTER (WHERE anoreg IS NOT NULL AND regexp_replace(regexp_replace(anoreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(anoreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(anoreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(anoreg, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> anoreg) AS padded FROM death_records
UNION ALL
SELECT 'depocu' AS column_name, count(*) AS rows, count(*) FILTER (WHERE depocu IS NULL) AS nulls, count(*) FILTER (WHERE depocu IS NOT NULL AND regexp_replace(regexp_replace(depocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(depocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(depocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(depocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> depocu) AS padded FROM death_records
UNION ALL
SELECT 'mupocu' AS column_name, count(*) AS rows, count(*) FILTER (WHERE mupocu IS NULL) AS nulls, count(*) FILTER (WHERE mupocu IS NOT NULL AND regexp_replace(regexp_replace(mupocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(mupocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(mupocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(mupocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> mupocu) AS padded FROM death_records
UNION ALL
SELECT 'areag' AS column_name, count(*) AS rows, count(*) FILTER (WHERE areag IS NULL) AS nulls, count(*) FILTER (WHERE areag IS NOT NULL AND regexp_replace(regexp_replace(areag, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(areag, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(areag, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(areag, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> areag) AS padded FROM death_records
UNION ALL
SELECT 'sexo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sexo IS NULL) AS nulls, count(*) FILTER (WHERE sexo IS NOT NULL AND regexp_replace(regexp_replace(sexo, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(sexo, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(sexo, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(sexo, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> sexo) AS padded FROM death_records
UNION ALL
SELECT 'diaocu' AS column_name, count(*) AS rows, count(*) FILTER (WHERE diaocu IS NULL) AS nulls, count(*) FILTER (WHERE diaocu IS NOT NULL AND regexp_replace(regexp_replace(diaocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(diaocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(diaocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(diaocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> diaocu) AS padded FROM death_records
UNION ALL
SELECT 'mesocu' AS column_name, count(*) AS rows, count(*) FILTER (WHERE mesocu IS NULL) AS nulls, count(*) FILTER (WHERE mesocu IS NOT NULL AND regexp_replace(regexp_replace(mesocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(mesocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(mesocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(mesocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> mesocu) AS padded FROM death_records
UNION ALL
SELECT 'anoocu' AS column_name, count(*) AS rows, count(*) FILTER (WHERE anoocu IS NULL) AS nulls, count(*) FILTER (WHERE anoocu IS NOT NULL AND regexp_replace(regexp_replace(anoocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(anoocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(anoocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(anoocu, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> anoocu) AS padded FROM death_records
UNION ALL
SELECT 'edadif' AS column_name, count(*) AS rows, count(*) FILTER (WHERE edadif IS NULL) AS nulls, count(*) FILTER (WHERE edadif IS NOT NULL AND regexp_replace(regexp_replace(edadif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(edadif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(edadif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(edadif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> edadif) AS padded FROM death_records
UNION ALL
SELECT 'perdif' AS column_name, count(*) AS rows, count(*) FILTER (WHERE perdif IS NULL) AS nulls, count(*) FILTER (WHERE perdif IS NOT NULL AND regexp_replace(regexp_replace(perdif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(perdif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(perdif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(perdif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> perdif) AS padded FROM death_records
UNION ALL
SELECT 'puedif' AS column_name, count(*) AS rows, count(*) FILTER (WHERE puedif IS NULL) AS nulls, count(*) FILTER (WHERE puedif IS NOT NULL AND regexp_replace(regexp_replace(puedif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(puedif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(puedif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(puedif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> puedif) AS padded FROM death_records
UNION ALL
SELECT 'ecidif' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ecidif IS NULL) AS nulls, count(*) FILTER (WHERE ecidif IS NOT NULL AND regexp_replace(regexp_replace(ecidif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(ecidif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(ecidif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(ecidif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> ecidif) AS padded FROM death_records
UNION ALL
SELECT 'escodif' AS column_name, count(*) AS rows, count(*) FILTER (WHERE escodif IS NULL) AS nulls, count(*) FILTER (WHERE escodif IS NOT NULL AND regexp_replace(regexp_replace(escodif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(escodif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(escodif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(escodif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> escodif) AS padded FROM death_records
UNION ALL
SELECT 'ciuodif' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ciuodif IS NULL) AS nulls, count(*) FILTER (WHERE ciuodif IS NOT NULL AND regexp_replace(regexp_replace(ciuodif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(ciuodif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(ciuodif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(ciuodif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> ciuodif) AS padded FROM death_records
UNION ALL
SELECT 'nacdif' AS column_name, count(*) AS rows, count(*) FILTER (WHERE nacdif IS NULL) AS nulls, count(*) FILTER (WHERE nacdif IS NOT NULL AND regexp_replace(regexp_replace(nacdif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(nacdif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(nacdif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(nacdif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> nacdif) AS padded FROM death_records
UNION ALL
SELECT 'predif' AS column_name, count(*) AS rows, count(*) FILTER (WHERE predif IS NULL) AS nulls, count(*) FILTER (WHERE predif IS NOT NULL AND regexp_replace(regexp_replace(predif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(predif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(predif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(predif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> predif) AS padded FROM death_records
UNION ALL
SELECT 'dredif' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dredif IS NULL) AS nulls, count(*) FILTER (WHERE dredif IS NOT NULL AND regexp_replace(regexp_replace(dredif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(dredif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(dredif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(dredif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> dredif) AS padded FROM death_records
UNION ALL
SELECT 'mredif' AS column_name, count(*) AS rows, count(*) FILTER (WHERE mredif IS NULL) AS nulls, count(*) FILTER (WHERE mredif IS NOT NULL AND regexp_replace(regexp_replace(mredif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(mredif, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(mredif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(mredif, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> mredif) AS padded FROM death_records
UNION ALL
SELECT 'caudef' AS column_name, count(*) AS rows, count(*) FILTER (WHERE caudef IS NULL) AS nulls, count(*) FILTER (WHERE caudef IS NOT NULL AND regexp_replace(regexp_replace(caudef, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(caudef, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(caudef, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(caudef, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> caudef) AS padded FROM death_records
UNION ALL
SELECT 'asist' AS column_name, count(*) AS rows, count(*) FILTER (WHERE asist IS NULL) AS nulls, count(*) FILTER (WHERE asist IS NOT NULL AND regexp_replace(regexp_replace(asist, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(asist, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(asist, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(asist, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> asist) AS padded FROM death_records
UNION ALL
SELECT 'ocur' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ocur IS NULL) AS nulls, count(*) FILTER (WHERE ocur IS NOT NULL AND regexp_replace(regexp_replace(ocur, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(ocur, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(ocur, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(ocur, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> ocur) AS padded FROM death_records
UNION ALL
SELECT 'cerdef' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cerdef IS NULL) AS nulls, count(*) FILTER (WHERE cerdef IS NOT NULL AND regexp_replace(regexp_replace(cerdef, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(cerdef, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(cerdef, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(cerdef, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> cerdef) AS padded FROM death_records
UNION ALL
SELECT '_source_file' AS column_name, count(*) AS rows, count(*) FILTER (WHERE _source_file IS NULL) AS nulls, count(*) FILTER (WHERE _source_file IS NOT NULL AND regexp_replace(regexp_replace(_source_file, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(_source_file, '[\x{00a0}\x{feff}]', ' ', 'g'), '^\s+|\s+$', '', 'g')) = 'ignorado') AS ignorado, count(*) FILTER (WHERE trim(regexp_replace(regexp_replace(_source_file, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> '' AND trim(regexp_replace(regexp_replace(_source_file, '[\x{00a0}\x{feff}]', ' ', 'g'), '\s+', ' ', 'g')) <> _source_file) AS padded FROM death_records

SELECT 'annual_totals' AS table_name, 'year' AS key_columns, count(*) AS rows, count(DISTINCT ROW(year)) AS distinct_keys,
       count(*) - count(DISTINCT ROW(year)) AS collisions, count(*) = count(DISTINCT ROW(year)) AS ok FROM annual_totals
UNION ALL SELECT 'annual_rates', 'year', count(*), count(DISTINCT ROW(year)), count(*) - count(DISTINCT ROW(year)), count(*) = count(DISTINCT ROW(year)) FROM annual_rates
UNION ALL SELECT 'short_list', 'codigo', count(*), count(DISTINCT ROW(codigo)), count(*) - count(DISTINCT ROW(codigo)), count(*) = count(DISTINCT ROW(codigo)) FROM short_list
UNION ALL SELECT 'run_log', 'run_id', count(*), count(DISTINCT ROW(run_id)), count(*) - count(DISTINCT ROW(run_id)), count(*) = count(DISTINCT ROW(run_id)) FROM run_log
UNION ALL SELECT 'wide_counts', '_source_file,codigo,sexo', count(*), count(DISTINCT ROW(_source_file, codigo, sexo)),
       count(*) - count(DISTINCT ROW(_source_file, codigo, sexo)), count(*) = count(DISTINCT ROW(_source_file, codigo, sexo)) FROM wide_counts

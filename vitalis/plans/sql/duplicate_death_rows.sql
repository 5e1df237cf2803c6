SELECT _source_file, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS repeated
FROM (SELECT *, count(*) AS n FROM death_records GROUP BY ALL) GROUP BY _source_file

WITH a AS (SELECT trim(codigo) AS v FROM wide_counts), al AS (SELECT DISTINCT trim(codigo) AS k FROM short_list),
b AS (SELECT trim(cause) AS v FROM gbd_estimates), bl AS (SELECT DISTINCT trim(group_name) AS k FROM cause_rules WHERE rule_kind = 'ranges')
SELECT 'wide_counts.codigo' AS check_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL OR v = '') AS null_rows,
       count(*) FILTER (WHERE v IS NULL OR v NOT IN (SELECT k FROM al WHERE k IS NOT NULL)) AS orphan_rows FROM a
UNION ALL
SELECT 'gbd_estimates.cause', count(*), count(*) FILTER (WHERE v IS NULL OR v = ''),
       count(*) FILTER (WHERE v IS NULL OR v NOT IN (SELECT k FROM bl WHERE k IS NOT NULL)) FROM b

SELECT 'location' AS column_name, trim(location) AS value, count(*) AS rows FROM gbd_estimates
WHERE trim(location) IS NULL OR trim(location) NOT IN ('Guatemala', 'Honduras', 'El Salvador', 'Costa Rica', 'Nicaragua', 'Panama', 'Panamá') GROUP BY 2
UNION ALL
SELECT 'cause', trim(cause), count(*) FROM gbd_estimates
WHERE trim(cause) IS NULL OR trim(cause) NOT IN (SELECT group_name FROM cause_rules WHERE rule_kind = 'ranges' AND group_name IS NOT NULL) GROUP BY 2

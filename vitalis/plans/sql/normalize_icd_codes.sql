SELECT caudef AS raw_value,
       CASE WHEN regexp_full_match(upper(trim(caudef)), '[A-Z][0-9]{2}[A-Z0-9]?') THEN upper(trim(caudef)) END AS cause_code,
       count(*) AS rows
FROM death_records GROUP BY caudef

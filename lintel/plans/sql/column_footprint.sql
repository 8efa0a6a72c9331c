SELECT column_name, count(level) AS n_levels, sum(bytes * n)::BIGINT AS plain_bytes,
       (sum(bytes) + sum(n) * CASE WHEN n_levels < 127 THEN 1 WHEN n_levels < 32767 THEN 2 ELSE 4 END)::BIGINT
           AS encoded_bytes,
       100 * (1 - encoded_bytes / nullif(plain_bytes, 0)) AS saved_pct
FROM (SELECT column_name, level, coalesce(strlen(level), 0) AS bytes, count(*) AS n FROM {{category_cells}} GROUP BY ALL)
GROUP BY column_name

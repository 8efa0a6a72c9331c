SELECT column_name, level, (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INTEGER AS code,
       count(*) AS n_homes
FROM {{category_cells}}
WHERE level IS NOT NULL
GROUP BY column_name, level

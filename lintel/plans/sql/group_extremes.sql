SELECT column_name,
       first(level ORDER BY mean DESC, level) AS highest_group, max(mean) AS highest_mean,
       first(level ORDER BY mean, level) AS lowest_group, min(mean) AS lowest_mean,
       first(level ORDER BY std DESC, level) FILTER (std IS NOT NULL) AS widest_group, max(std) AS widest_std,
       max(mean) / nullif(min(mean), 0) AS mean_ratio
FROM (
    SELECT column_name, level, avg(sale_price) AS mean, stddev_samp(sale_price) AS std
    FROM {{category_cells}}
    WHERE level IS NOT NULL
    GROUP BY ALL
)
GROUP BY column_name

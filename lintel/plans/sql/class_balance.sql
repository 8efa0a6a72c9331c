WITH priced AS (SELECT sale_price, median(sale_price) OVER () AS median_price FROM {{unique_homes}}),
classes AS (
    SELECT unnest([0, 1]) AS label, max(median_price) AS median_price,
           unnest([count(*) FILTER (sale_price <= median_price), count(*) FILTER (sale_price > median_price)]) AS n_homes
    FROM priced
)
SELECT *, 100 * n_homes / sum(n_homes) OVER () AS class_pct, class_pct < 35 AS too_rare FROM classes

WITH cells AS (SELECT * FROM {{unique_cells}} WHERE column_name IN ('sale_price', 'lot_area')),
fences AS (
    SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence
    FROM {{column_statistics}}
)
SELECT fences.*, count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS n_outliers,
       100 * n_outliers / count(*) AS outlier_pct
FROM fences JOIN cells USING (column_name)
GROUP BY ALL

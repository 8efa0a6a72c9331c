WITH cells AS {{cleaned_cells}},
summary AS {{column_statistics}},
outliers AS (
    SELECT column_name, count(*) FILTER (value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers
    FROM cells JOIN summary USING (column_name)
    GROUP BY column_name
)
SELECT column_name, n_values, mean, std, minimum, q1, median, q3, maximum, skewness, n_outliers,
       pearson AS pearson_price, spearman AS spearman_price
FROM summary JOIN outliers USING (column_name)
JOIN {{pair_correlations}} ON col_a = column_name AND col_b = 'sale_price'

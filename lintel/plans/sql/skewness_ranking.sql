WITH cells AS {{unique_cells}}
SELECT column_name, n_values, skewness,
       (row_number() OVER (ORDER BY round(abs(skewness), 10) DESC NULLS LAST, ordinal))::INTEGER AS skew_rank
FROM {{column_statistics}}

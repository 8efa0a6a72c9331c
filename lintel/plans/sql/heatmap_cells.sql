WITH cells AS {{cleaned_cells}}
SELECT panel, col_a AS row_name, col_b AS col_name, cell_value
FROM (SELECT *, abs(spearman - pearson) AS gap, pearson AS pearson_lower FROM {{pair_correlations}})
UNPIVOT INCLUDE NULLS (cell_value FOR panel IN (pearson, spearman, gap, pearson_lower))
WHERE panel != 'pearson_lower' OR a > b

WITH cells AS {{cleaned_cells}}
SELECT col_a, col_b, pearson, spearman, abs(spearman - pearson) AS gap,
       (row_number() OVER (ORDER BY round(abs(spearman - pearson), 10) DESC, a, b))::INTEGER AS gap_rank
FROM {{pair_correlations}}
WHERE a < b AND pearson IS NOT NULL
QUALIFY gap_rank <= 3

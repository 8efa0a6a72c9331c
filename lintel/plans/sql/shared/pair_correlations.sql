-- Both correlations of every ordered pair of columns of the enclosing statement's "cells".
WITH pairs AS (
    SELECT l.ordinal AS a, r.ordinal AS b, l.column_name AS col_a, r.column_name AS col_b,
           l.value + 0 * r.value AS x, r.value + 0 * l.value AS y
    FROM cells l JOIN cells r USING (home_id)
), ranked AS (
    SELECT *,
           0 * x + rank() OVER (PARTITION BY a, b ORDER BY x) + count(*) OVER (PARTITION BY a, b, x) / 2 AS rank_x,
           0 * y + rank() OVER (PARTITION BY a, b ORDER BY y) + count(*) OVER (PARTITION BY a, b, y) / 2 AS rank_y
    FROM pairs
)
SELECT a, b, col_a, col_b, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN if(a = b, 1, corr(x, y)) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN if(a = b, 1, corr(rank_x, rank_y)) END AS spearman
FROM ranked
GROUP BY a, b, col_a, col_b

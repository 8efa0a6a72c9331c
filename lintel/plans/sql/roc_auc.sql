WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY probability)
              + (count(*) OVER (PARTITION BY model, probability) - 1) / 2 AS mean_rank
    FROM {{logged_scores}}
)
SELECT model, count(*) FILTER (outcome = 1) AS n_positive, count(*) FILTER (outcome = 0) AS n_negative,
       (sum(mean_rank * outcome) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (VALUES ('a'), ('b')) models(model) LEFT JOIN ranked USING (model)
GROUP BY model

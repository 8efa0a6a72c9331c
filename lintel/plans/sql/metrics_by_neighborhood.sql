WITH ranked AS (
    SELECT model, neighborhood, outcome, (probability > 0.5)::INTEGER AS predicted,
           rank() OVER (PARTITION BY model, neighborhood ORDER BY probability)
           + (count(*) OVER (PARTITION BY model, neighborhood, probability) - 1) / 2 AS mean_rank
    FROM {{logged_scores}} JOIN {{unique_homes}} USING (home_id)
    WHERE neighborhood IS NOT NULL
)
SELECT model, neighborhood, count(*) AS n_rows, avg((outcome = predicted)::INTEGER) AS accuracy,
       sum(outcome * predicted) / greatest(sum(predicted), 1) AS "precision",
       sum(outcome * predicted) / greatest(sum(outcome), 1) AS recall,
       2 * sum(outcome * predicted) / greatest(sum(outcome + predicted), 1) AS f1,
       (sum(mean_rank * outcome) - sum(outcome) * (sum(outcome) + 1) / 2) / nullif(sum(outcome) * sum(1 - outcome), 0)
           AS auc
FROM ranked
GROUP BY model, neighborhood

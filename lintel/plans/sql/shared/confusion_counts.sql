-- The four confusion counts of both logged models.
SELECT model,
       count(*) FILTER (outcome = 1 AND probability > 0.5) AS tp,
       count(*) FILTER (outcome = 0 AND probability > 0.5) AS fp,
       count(*) FILTER (outcome = 1 AND probability <= 0.5) AS fn,
       count(*) FILTER (outcome = 0 AND probability <= 0.5) AS tn
FROM (VALUES ('a'), ('b')) models(model)
LEFT JOIN {{logged_scores}} USING (model)
GROUP BY model

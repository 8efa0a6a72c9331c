WITH counts AS (
    SELECT model, threshold,
           count(*) FILTER (outcome = 1 AND probability >= threshold) AS tp,
           count(*) FILTER (outcome = 0 AND probability >= threshold) AS fp,
           count(*) FILTER (outcome = 1 AND probability < threshold) AS fn
    FROM (SELECT model, unnest([0.3, 0.4, 0.5, 0.6, 0.7]::DOUBLE[]) AS threshold FROM (VALUES ('a'), ('b')) models(model))
    LEFT JOIN {{logged_scores}} USING (model)
    GROUP BY ALL
), rates AS (
    SELECT *, tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM counts
)
SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold) = 1 AS is_best FROM rates

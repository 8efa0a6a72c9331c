SELECT model, (scored_at AT TIME ZONE 'UTC')::DATE AS scored_day,
       count(*) FILTER (outcome = 1 AND probability > 0.5) AS tp,
       count(*) FILTER (outcome = 0 AND probability > 0.5) AS fp,
       count(*) FILTER (outcome = 1 AND probability <= 0.5) AS fn,
       count(*) FILTER (outcome = 0 AND probability <= 0.5) AS tn,
       (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM {{logged_scores}}
GROUP BY model, scored_day

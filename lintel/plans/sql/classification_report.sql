WITH tallies AS (
    SELECT model, unnest(['0', '1']) AS entry, unnest([tn, tp]) AS hits, unnest([tn + fn, tp + fp]) AS predicted,
           unnest([tn + fp, tp + fn]) AS support, (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy
    FROM {{confusion_counts}}
), classes AS (
    SELECT model, entry, hits / greatest(predicted, 1) AS "precision", hits / greatest(support, 1) AS recall,
           2 * hits / greatest(predicted + support, 1) AS f1, support, accuracy
    FROM tallies
)
SELECT * FROM classes
UNION ALL
SELECT model, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted', sum("precision" * support) / greatest(sum(support), 1),
       sum(recall * support) / greatest(sum(support), 1), sum(f1 * support) / greatest(sum(support), 1),
       sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model

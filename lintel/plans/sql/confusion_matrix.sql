SELECT model, unnest([0, 0, 1, 1]) AS outcome, unnest([0, 1, 0, 1]) AS predicted_class,
       unnest([tn, fp, fn, tp]) AS n_rows
FROM {{confusion_counts}}

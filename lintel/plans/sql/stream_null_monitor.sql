WITH texts AS (
    SELECT (recorded_at AT TIME ZONE 'UTC')::DATE AS recorded_day,
           COLUMNS(* EXCLUDE (delivery_id, arrived_at, recorded_at, home_id))::VARCHAR
    FROM {{tidy_listings}}
)
SELECT recorded_day, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       100 * n_missing / n_rows AS missing_pct,
       CASE WHEN n_missing = 0 THEN 'complete' WHEN missing_pct <= 20 THEN 'low' ELSE 'high' END AS policy
FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (recorded_day))))
GROUP BY recorded_day, column_name

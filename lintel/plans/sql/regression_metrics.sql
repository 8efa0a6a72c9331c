SELECT model, count(error) AS n_rows, avg(error * error) AS mse,
       CASE WHEN count(error) < 2 THEN NULL WHEN min(actual) = max(actual) THEN (mse = 0)::DOUBLE
            ELSE 1 - mse / var_pop(actual) END AS r2
FROM (
    SELECT model, if(isfinite(estimate), estimate, NULL) - actual_price AS error, actual_price + 0 * error AS actual
    FROM score_log UNPIVOT INCLUDE NULLS (estimate FOR model IN (price_a AS a, price_b AS b))
)
GROUP BY model

SELECT column_name, unnest([2.5, 25, 50, 75, 97.5]::DOUBLE[]) AS pct, count(if(isfinite(value), value, NULL)) AS n_values,
       unnest(quantile_cont(if(isfinite(value), value, NULL), [0.025, 0.25, 0.5, 0.75, 0.975])) AS quantile_value
FROM score_log
UNPIVOT INCLUDE NULLS (value FOR column_name IN (actual_price, price_a, price_b, prob_a, prob_b))
GROUP BY column_name

WITH errors AS (
    SELECT score_id, home_id, if(isfinite(price_a), price_a, NULL) - actual_price AS price_error,
           -price_error AS highest, price_error AS lowest, -abs(price_error) AS magnitude
    FROM score_log
)
SELECT ranking, (row_number() OVER (PARTITION BY ranking ORDER BY sort_key, score_id))::INTEGER AS place,
       score_id, home_id, price_error
FROM errors UNPIVOT (sort_key FOR ranking IN (highest, lowest, magnitude))
QUALIFY place <= 5

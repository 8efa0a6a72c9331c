WITH fill AS (
    SELECT if(5 * count(total_bsmt_sf) >= 4 * count(*), median(total_bsmt_sf), NULL) FROM {{tidy_homes}}
)
SELECT neighborhood, count(*) AS n_homes, avg(sale_price) AS mean_price, stddev_samp(sale_price) AS std_price,
       avg(coalesce(total_bsmt_sf, (FROM fill))) AS mean_basement,
       (row_number() OVER (ORDER BY avg(sale_price) DESC, neighborhood))::INTEGER AS price_rank
FROM {{unique_homes}}
WHERE neighborhood IS NOT NULL
GROUP BY neighborhood

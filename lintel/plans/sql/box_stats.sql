SELECT bldg_type, (row_number() OVER (ORDER BY median DESC, bldg_type))::INTEGER AS box_rank, count(*) AS n_homes,
       min(sale_price) FILTER (sale_price >= lower_fence) AS whisker_low, q1, median, q3,
       max(sale_price) FILTER (sale_price <= upper_fence) AS whisker_high,
       count(*) FILTER (sale_price NOT BETWEEN lower_fence AND upper_fence) AS n_fliers
FROM {{fenced_prices}}
GROUP BY bldg_type, q1, median, q3

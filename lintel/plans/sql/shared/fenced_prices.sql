-- Each home that has a building type, with the price quartiles and fences of that type.
SELECT home_id, bldg_type, sale_price, q1, median, q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM {{unique_homes}}
JOIN (
    SELECT bldg_type, quantile_cont(sale_price, 0.25) AS q1, median(sale_price) AS median,
           quantile_cont(sale_price, 0.75) AS q3
    FROM {{unique_homes}}
    GROUP BY bldg_type
) USING (bldg_type)

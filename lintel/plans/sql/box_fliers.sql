SELECT home_id, bldg_type, sale_price, if(sale_price < lower_fence, 'low', 'high') AS side,
       if(sale_price < lower_fence, lower_fence, upper_fence) AS fence
FROM {{fenced_prices}}
WHERE sale_price NOT BETWEEN lower_fence AND upper_fence

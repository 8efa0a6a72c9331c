SELECT row_number() OVER (ORDER BY home_id) - 1 AS row_pos, home_id, sale_price FROM {{unique_homes}}

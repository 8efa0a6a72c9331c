SELECT gr_liv_area, sale_price, overall_qual, count(*) AS n_homes FROM {{unique_homes}} GROUP BY ALL

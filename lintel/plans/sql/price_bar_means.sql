SELECT neighborhood, mean_price, price_rank AS bar_no FROM {{neighborhood_price_report}}

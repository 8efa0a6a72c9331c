SELECT home_id, overall_qual, overall_cond, year_built, total_bsmt_sf, gr_liv_area, full_bath, bedroom_abv_gr,
       garage_cars, pool_area, misc_val, lot_area
FROM {{clean_homes}}

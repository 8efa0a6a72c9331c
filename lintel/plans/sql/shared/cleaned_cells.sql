-- One row per cleaned home and numeric column.
SELECT home_id, column_name, value,
       list_position(['overall_qual', 'overall_cond', 'year_built', 'total_bsmt_sf', 'gr_liv_area', 'full_bath',
                      'bedroom_abv_gr', 'garage_cars', 'pool_area', 'misc_val', 'lot_area', 'sale_price'],
                     column_name) AS ordinal
FROM {{clean_homes}}
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    overall_qual, overall_cond, year_built, total_bsmt_sf, gr_liv_area, full_bath,
    bedroom_abv_gr, garage_cars, pool_area, misc_val, lot_area, sale_price))

WITH cells AS (
    SELECT delivery_id, column_name, value
    FROM {{tidy_listings}}
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        overall_qual, year_built, total_bsmt_sf, gr_liv_area, full_bath, bedroom_abv_gr,
        garage_cars, pool_area, misc_val, lot_area, sale_price))
), fills AS (
    SELECT column_name, if(5 * count(value) >= 4 * count(*), median(value), NULL) AS fill FROM cells GROUP BY column_name
)
SELECT * FROM (SELECT delivery_id, column_name, coalesce(value, fill) AS value FROM cells JOIN fills USING (column_name))
PIVOT (max(value) FOR column_name IN (
    overall_qual, year_built, total_bsmt_sf, gr_liv_area, full_bath, bedroom_abv_gr,
    garage_cars, pool_area, misc_val, lot_area, sale_price))

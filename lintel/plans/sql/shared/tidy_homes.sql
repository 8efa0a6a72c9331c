-- All rows of the homes, with null as the only missing value.
SELECT * REPLACE (
    if(isfinite(total_bsmt_sf), total_bsmt_sf, NULL) AS total_bsmt_sf,
    if(isfinite(garage_cars), garage_cars, NULL) AS garage_cars,
    if(isfinite(pool_area), pool_area, NULL) AS pool_area,
    if(isfinite(misc_val), misc_val, NULL) AS misc_val,
    if(isfinite(lot_area), lot_area, NULL) AS lot_area
)
FROM homes

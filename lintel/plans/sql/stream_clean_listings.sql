WITH fills AS (
    SELECT median(COLUMNS(*)) FROM (SELECT total_bsmt_sf, garage_cars, pool_area, misc_val, lot_area FROM {{tidy_homes}})
), usual_condition AS (
    SELECT median({{condition_number}}) FROM {{unique_homes}}
), records AS (
    SELECT DISTINCT * EXCLUDE (delivery_id, arrived_at) REPLACE (
        coalesce(total_bsmt_sf, (SELECT total_bsmt_sf FROM fills)) AS total_bsmt_sf,
        coalesce(garage_cars, (SELECT garage_cars FROM fills)) AS garage_cars,
        coalesce(pool_area, (SELECT pool_area FROM fills)) AS pool_area,
        coalesce(misc_val, (SELECT misc_val FROM fills)) AS misc_val,
        coalesce(lot_area, (SELECT lot_area FROM fills)) AS lot_area
    )
    FROM {{tidy_listings}}
)
SELECT * REPLACE (trunc(coalesce({{condition_number}}, (FROM usual_condition)))::BIGINT AS overall_cond) FROM records

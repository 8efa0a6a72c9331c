WITH tidy AS {{tidy_homes}},
fills AS (
    SELECT if(5 * count(COLUMNS(*)) >= 4 * count(*), median(COLUMNS(*)), NULL)
    FROM (SELECT total_bsmt_sf, garage_cars, pool_area, misc_val, lot_area FROM tidy)
), filled AS (
    SELECT DISTINCT * REPLACE (
        coalesce(total_bsmt_sf, (SELECT total_bsmt_sf FROM fills)) AS total_bsmt_sf,
        coalesce(garage_cars, (SELECT garage_cars FROM fills)) AS garage_cars,
        coalesce(pool_area, (SELECT pool_area FROM fills)) AS pool_area,
        coalesce(misc_val, (SELECT misc_val FROM fills)) AS misc_val,
        coalesce(lot_area, (SELECT lot_area FROM fills)) AS lot_area
    )
    FROM tidy
), parsed AS (
    SELECT * REPLACE ({{condition_number}} AS overall_cond) FROM filled
)
SELECT * REPLACE (
    trunc(coalesce(overall_cond, (SELECT median(overall_cond) FROM parsed)))::BIGINT AS overall_cond,
    nullif(neighborhood, '') AS neighborhood,
    nullif(bldg_type, '') AS bldg_type,
    nullif(house_style, '') AS house_style,
    nullif(sale_condition, '') AS sale_condition,
    nullif(alley, '') AS alley
)
FROM parsed

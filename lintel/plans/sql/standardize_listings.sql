WITH filled AS (
    SELECT column_name, coalesce(median(value) OVER (PARTITION BY column_name), 0) AS fill, coalesce(value, fill) AS x
    FROM {{unique_cells}}
), learned AS (
    SELECT column_name, fill, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation FROM filled GROUP BY ALL
), listed AS (
    SELECT delivery_id, column_name, value
    FROM {{tidy_listings}}
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        overall_qual, year_built, total_bsmt_sf, gr_liv_area, full_bath, bedroom_abv_gr,
        garage_cars, pool_area, misc_val, lot_area))
)
SELECT *
FROM (
    SELECT delivery_id, column_name, (coalesce(value, fill) - mean) / deviation AS z
    FROM listed JOIN learned USING (column_name)
)
PIVOT (max(z) FOR column_name IN (
    overall_qual, year_built, total_bsmt_sf, gr_liv_area, full_bath, bedroom_abv_gr,
    garage_cars, pool_area, misc_val, lot_area))

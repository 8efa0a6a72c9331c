WITH records AS (
    SELECT list(if(kind = 'missing', NULL, field) ORDER BY ordinal) AS f
    FROM {{csv_fields}} JOIN {{home_columns}} USING (ordinal)
    GROUP BY line_id
    HAVING bool_and(data_type = 'string' OR kind IN ('missing', 'integer') OR (data_type, kind) = ('double', 'decimal'))
)
SELECT f[1]::BIGINT AS home_id, f[2] AS neighborhood, f[3] AS bldg_type, f[4] AS house_style,
       f[5]::BIGINT AS overall_qual, f[6] AS overall_cond, f[7]::BIGINT AS year_built, f[8]::DOUBLE AS total_bsmt_sf,
       f[9]::BIGINT AS gr_liv_area, f[10]::BIGINT AS full_bath, f[11]::BIGINT AS bedroom_abv_gr,
       f[12]::DOUBLE AS garage_cars, f[13]::DOUBLE AS pool_area, f[14]::DOUBLE AS misc_val, f[15]::DOUBLE AS lot_area,
       f[16] AS sale_condition, f[17] AS alley, f[18]::BIGINT AS sale_price
FROM records

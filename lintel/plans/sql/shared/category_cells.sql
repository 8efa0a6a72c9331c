-- One row per home and category column.
SELECT home_id, sale_price, column_name, level
FROM {{unique_homes}}
UNPIVOT INCLUDE NULLS (level FOR column_name IN (neighborhood, bldg_type, house_style, sale_condition))

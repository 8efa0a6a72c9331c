SELECT *
FROM (SELECT home_id, column_name, code FROM {{category_cells}} LEFT JOIN {{category_levels}} USING (column_name, level))
PIVOT (max(code) FOR column_name IN (neighborhood, bldg_type, house_style, sale_condition))

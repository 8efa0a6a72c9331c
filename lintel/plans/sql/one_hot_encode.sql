WITH ordered AS (
    SELECT list({column_name: column_name, level: level}
                ORDER BY list_position(['neighborhood', 'bldg_type', 'house_style', 'sale_condition'], column_name), code)
    FROM {{category_levels}}
    WHERE code > 0
), held AS (
    SELECT home_id, list({column_name: column_name, level: level}) AS own, coalesce((FROM ordered), []) AS known
    FROM {{category_cells}}
    GROUP BY home_id
)
SELECT home_id, list_transform(known, lambda one: list_contains(own, one)::INTEGER) AS indicators,
       list_transform(list_filter(known, lambda one: list_contains(own, one)),
                      lambda one: one.column_name || '_' || one.level) AS active_names
FROM held

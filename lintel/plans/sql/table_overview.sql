SELECT *, if(data_type = 'string', 'categorical', 'numeric') AS kind,
       CASE column_name WHEN 'home_id' THEN 'id' WHEN 'sale_price' THEN 'target' WHEN 'alley' THEN 'dropped'
            ELSE 'feature' END AS role,
       (SELECT count(*) FROM homes) AS n_rows, (count(*) OVER ())::INTEGER AS n_columns
FROM {{home_columns}}

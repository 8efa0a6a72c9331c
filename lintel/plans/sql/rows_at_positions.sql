SELECT row_number() OVER (ORDER BY home_id) - 1 AS row_pos, *
FROM {{tidy_homes}}
QUALIFY row_pos IN (0, 1, 2, 3, 4, 10, 100, 500)

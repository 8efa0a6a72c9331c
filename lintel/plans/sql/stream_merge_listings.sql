SELECT *
FROM (FROM {{unique_homes}} UNION ALL BY NAME SELECT recorded_at, * EXCLUDE (arrived_at, recorded_at) FROM {{tidy_listings}})
QUALIFY row_number() OVER (PARTITION BY home_id ORDER BY recorded_at DESC NULLS LAST, delivery_id DESC) = 1

SELECT earliest.delivery_id, row_number() OVER (ORDER BY earliest) - 1 AS row_pos, home_id, recorded_at, n_copies
FROM (
    SELECT * EXCLUDE (delivery_id, arrived_at), min(struct_pack(arrived_at, delivery_id)) AS earliest, count(*) AS n_copies
    FROM {{tidy_listings}}
    GROUP BY ALL
)

SELECT unnest([1, 2]) AS request_no, unnest([true, false]) AS built, count(*) AS n_rows,
       count(DISTINCT home_id) AS n_homes, sum(sale_price)::BIGINT AS price_total
FROM homes

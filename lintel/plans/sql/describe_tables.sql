WITH numbers AS (
    SELECT 'homes' AS table_name, column_name, value::DOUBLE AS value
    FROM homes UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        overall_qual, year_built, total_bsmt_sf, gr_liv_area, full_bath, bedroom_abv_gr,
        garage_cars, pool_area, misc_val, lot_area, sale_price))
    UNION ALL
    SELECT 'customer', column_name, value
    FROM customer UNPIVOT INCLUDE NULLS (value FOR column_name IN (c_nationkey, c_acctbal))
    UNION ALL
    SELECT 'orders', column_name, value
    FROM orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (o_custkey, o_totalprice))
    UNION ALL
    SELECT 'lineitem', column_name, value
    FROM lineitem UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax))
    UNION ALL
    SELECT 'events', unnest(['user_id', 'value']), unnest([user_id, value]) FROM events
), cells AS (
    SELECT column_name, table_name AS ordinal, if(isfinite(value), value, NULL) AS value FROM numbers
)
SELECT ordinal AS table_name, column_name, n_values, mean, std, minimum, q1, median, q3, maximum
FROM {{column_statistics}}

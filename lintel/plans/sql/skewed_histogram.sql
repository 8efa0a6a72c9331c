WITH cells AS {{unique_cells}},
chosen AS {{most_skewed_column}},
counts AS (
    SELECT least(floor(20 * (value - minimum) / (maximum - minimum)), 19) AS bin_no, count(*) AS n
    FROM cells JOIN chosen USING (column_name)
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT column_name, bin_no::INTEGER AS bin_no, minimum + (maximum - minimum) * bin_no / 20 AS bin_low,
       minimum + (maximum - minimum) * (bin_no + 1) / 20 AS bin_high, coalesce(n, 0) AS n_homes
FROM (SELECT *, unnest(range(20)) AS bin_no FROM chosen) LEFT JOIN counts USING (bin_no)

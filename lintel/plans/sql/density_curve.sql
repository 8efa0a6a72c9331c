WITH cells AS {{unique_cells}},
grid AS (
    SELECT *, minimum + (maximum - minimum) * point_no / 199 AS x, std * pow(n_values, -0.2) AS h
    FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM {{most_skewed_column}})
), curve AS (
    SELECT column_name, point_no, x,
           sum((maximum - minimum) / 20 * exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN cells USING (column_name)
    GROUP BY ALL
)
SELECT * REPLACE (if(height < 1e-12, 0, height) AS height) FROM curve

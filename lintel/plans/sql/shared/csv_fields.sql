-- Every field of every well-formed CSV record, with its kind.
WITH raw AS (
    SELECT line_id, unnest(range(1, 19)) AS ordinal,
           unnest(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)) AS token
    FROM home_csv_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){18}')
      AND split_part(line_text, ',', 1) NOT IN ('home_id', '"home_id"')
), unquoted AS (
    SELECT line_id, ordinal, if(token ^@ '"', replace(token[2:-2], '""', '"'), token) AS field FROM raw
)
SELECT *,
       CASE WHEN field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN 'missing'
            WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *') AND try_cast(field AS BIGINT) IS NOT NULL THEN 'integer'
            WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(field AS DOUBLE)) THEN 'decimal'
            ELSE 'text' END AS kind
FROM unquoted

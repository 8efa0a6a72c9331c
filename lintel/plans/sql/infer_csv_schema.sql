SELECT column_name, names.ordinal,
       CASE WHEN bool_or(kind = 'text') THEN 'string' WHEN bool_or(kind != 'integer') THEN 'double'
            ELSE 'bigint' END AS inferred_type,
       count(*) FILTER (kind = 'missing') AS n_missing, count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'text') AS n_text
FROM {{home_columns}} names LEFT JOIN {{csv_fields}} USING (ordinal)
GROUP BY column_name, names.ordinal

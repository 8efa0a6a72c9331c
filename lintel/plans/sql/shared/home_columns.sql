-- The columns of the homes with their positions and types.
SELECT name AS column_name, (cid + 1)::INTEGER AS ordinal, replace(lower(type), 'varchar', 'string') AS data_type
FROM pragma_table_info('homes')

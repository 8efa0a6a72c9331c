-- The gaps in each column of the enclosing statement's "counted".
SELECT column_name, count(*) FILTER (value IS NULL) AS n_missing, 100 * n_missing / count(*) AS missing_pct
FROM (SELECT COLUMNS(*)::VARCHAR FROM counted)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name

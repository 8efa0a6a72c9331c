-- An expression: "candidate" if it is standard JSON, else null. DuckDB alone allows trailing commas and NaN.
CASE WHEN json_valid(candidate)
      AND NOT regexp_matches(regexp_replace(candidate, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
     THEN candidate END

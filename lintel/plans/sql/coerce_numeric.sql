SELECT *, trunc(coalesce(parsed, median(parsed) OVER ()))::BIGINT AS rating
FROM (SELECT home_id, overall_cond AS raw_text, {{condition_number}} AS parsed FROM {{unique_homes}})

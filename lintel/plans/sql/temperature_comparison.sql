SELECT request_id, left(cold, 200) AS preview_t0, left(warm, 200) AS preview_t7, cold = warm AS same_reply
FROM (
    SELECT request_id, max(reply) FILTER (temperature = 0) AS cold, max(reply) FILTER (temperature = 0.7) AS warm
    FROM (SELECT *, {{stripped_reply}} AS reply FROM {{first_answers}})
    GROUP BY request_id
)

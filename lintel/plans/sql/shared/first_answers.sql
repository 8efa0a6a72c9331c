-- The reply, if there is a readable one, in the earliest recorded answer to each call.
WITH earliest AS (
    SELECT request_id, temperature, if(http_status = 200, body_text, NULL) AS candidate
    FROM endpoint_responses
    QUALIFY row_number() OVER (PARTITION BY request_id, temperature ORDER BY received_at, response_id) = 1
), parsed AS (
    SELECT *, json_extract({{standard_json}}, '$.choices[0].message.content') AS content FROM earliest
)
SELECT request_id, temperature, if(json_type(content) = 'VARCHAR', content ->> '$', NULL) AS reply_text
FROM parsed

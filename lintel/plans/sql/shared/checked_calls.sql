-- Every request at both temperatures: where its reply came from, and the verdict on it.
WITH replies AS (
    SELECT request_id, temperature,
           CASE WHEN blocked THEN 'blocked' WHEN answer.reply_text IS NULL THEN 'fallback' ELSE 'remote' END AS source,
           if(blocked, NULL, answer.reply_text) AS remote_text,
           if(blocked, NULL, coalesce(answer.reply_text, stock.reply_text)) AS reply_text
    FROM (SELECT *, unnest([0.0, 0.7]::DOUBLE[]) AS temperature FROM {{pii_gate}})
    JOIN {{offline_explanation}} stock USING (request_id)
    LEFT JOIN {{first_answers}} answer USING (request_id, temperature)
)
SELECT * REPLACE (if(source = 'blocked', 'blocked', status) AS status) FROM {{checked_replies}}

WITH replies AS (SELECT DISTINCT * FROM reply_archive)
SELECT reply_id, status, fields[1] AS prediction_label, fields[2] AS confidence_level, fields[3] AS top_reason,
       fields[4] AS second_reason, fields[5] AS next_step
FROM {{checked_replies}}

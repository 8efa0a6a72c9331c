SELECT request_id, source, status, fields[1] AS prediction_label, fields[2] AS confidence_level
FROM {{checked_calls}}
WHERE temperature = 0

SELECT request_id, source, remote_text, reply_text FROM {{checked_calls}} WHERE temperature = 0

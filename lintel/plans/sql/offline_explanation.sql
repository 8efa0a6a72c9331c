SELECT request_id,
       coalesce(try_cast(regexp_extract(user_prompt, 'Predicted Class:[\t-\r\x85\pZ]*([0-9])', 1) AS INTEGER), 1)
           AS parsed_class,
       coalesce(try_cast(regexp_extract(user_prompt, 'Predicted Probability:[\t-\r\x85\pZ]*([0-9.]+)', 1) AS DOUBLE), 0.85)
           AS parsed_probability,
       if(parsed_class = 1, 'High Value Home', 'Low/Average Value Home') AS prediction_label,
       if(parsed_probability BETWEEN 0.2 AND 0.8, 'medium', 'high') AS confidence_level,
       json_object(
           'prediction_label', prediction_label,
           'confidence_level', confidence_level,
           'top_reason', 'Build quality and living area usually weigh most in this model.',
           'second_reason', 'Age, basement size and location usually weigh less.',
           'next_step', 'This is a stock reply; have an agent review the home before relying on it.'
       )::VARCHAR AS reply_text
FROM explain_requests

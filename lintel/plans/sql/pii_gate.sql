SELECT request_id,
       regexp_matches(coalesce(user_prompt, ''), '[\w.+-]@[[:alnum:]-]+\.[[:alnum:].-]') AS has_email,
       regexp_matches(
           coalesce(user_prompt, ''),
           '(^|[^\pL\pN_])(\p{Nd}{10}|(\p{Nd}{3}[-.\t-\r\x85\pZ]){2}\p{Nd}{4})($|[^\pL\pN_])'
       ) AS has_phone,
       has_email OR has_phone AS blocked
FROM explain_requests

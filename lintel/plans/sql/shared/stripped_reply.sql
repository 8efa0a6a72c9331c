-- An expression: reply_text without Unicode white space at its ends.
regexp_replace(reply_text, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')

-- The enclosing statement's "replies" with a status and the list of the five required strings.
WITH documents AS (
    SELECT * EXCLUDE (candidate), {{standard_json}} AS document
    FROM (SELECT *, {{stripped_reply}} AS candidate FROM replies)
), members AS (
    SELECT *, list_reverse(json_keys(document)) AS last_keys, list_reverse(json_extract(document, '$.*')) AS last_values
    FROM documents
), required AS (
    SELECT *,
           list_transform(
               list_transform(['prediction_label', 'confidence_level', 'top_reason', 'second_reason', 'next_step'],
                              lambda wanted: last_values[list_position(last_keys, wanted)]),
               lambda member: if(json_type(member) = 'VARCHAR', json_extract_string(member, '$'), NULL)) AS found
    FROM members
)
SELECT * EXCLUDE (document, last_keys, last_values, found),
       CASE WHEN document IS NULL THEN 'parse_error' WHEN list_count(found) = 5 THEN 'pass'
            ELSE 'schema_error' END AS status,
       if(list_count(found) = 5, found, ['null', 'null', 'null', 'null', 'null']) AS fields
FROM required

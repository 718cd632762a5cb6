-- One row per element of the result array of a valid response.
WITH entries AS (
    SELECT poll_id, polled_at, unnest(list) AS entry, generate_subscripts(list, 1) - 1 AS pos
    FROM (
        SELECT *, json_extract(if(json_valid(body), body, '{}'), '$.result[*]') AS list
        FROM poll_responses
    )
), kinds AS (
    SELECT *, CASE
        WHEN json_type(entry, '$.message') = 'OBJECT' THEN 'message'
        WHEN json_type(entry, '$.edited_message') = 'OBJECT' THEN 'edited_message'
        WHEN json_type(entry, '$.channel_post') = 'OBJECT' THEN 'channel_post'
        WHEN json_type(entry, '$.my_chat_member') = 'OBJECT' THEN 'my_chat_member'
        WHEN json_type(entry, '$.inline_query') = 'OBJECT' THEN 'inline_query'
        ELSE 'other'
    END AS kind
    FROM entries
), fields AS (
    SELECT *,
        json_extract_string(entry, '$.' || kind || '.chat.id') AS raw_chat,
        json_extract(entry, '$.update_id')::VARCHAR AS raw_update,
        json_extract_string(entry, '$.' || kind || '.text') AS text
    FROM kinds
)
SELECT poll_id, polled_at, pos, kind, text,
    if(regexp_full_match(raw_chat, '-?\d+'), try_cast(raw_chat AS BIGINT), NULL) AS chat_id,
    if(regexp_full_match(raw_update, '-?\d+'), try_cast(raw_update AS BIGINT), NULL) AS update_id
FROM fields

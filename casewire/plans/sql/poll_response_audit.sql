SELECT p.poll_id,
    CASE
        WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'no_body'
        WHEN NOT json_valid(body) THEN 'not_json'
        WHEN json_type(body) <> 'OBJECT' THEN 'not_json'
        WHEN json_type(body, '$.result') IS DISTINCT FROM 'ARRAY' THEN 'no_result'
        WHEN count(pos) = 0 THEN 'empty'
        ELSE 'ok'
    END AS verdict,
    count(pos) AS entries,
    count(*) FILTER (kind <> 'message') AS no_message,
    count(*) FILTER (kind = 'message' AND chat_id IS NULL) AS bad_chat_id,
    count(DISTINCT chat_id) FILTER (kind = 'message') AS chats
FROM poll_responses p
LEFT JOIN $feed_entries e ON e.poll_id = p.poll_id
GROUP BY p.poll_id, body

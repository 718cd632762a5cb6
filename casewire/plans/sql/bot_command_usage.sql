SELECT sent_at::DATE AS activity_date,
    lower(regexp_extract(text, '^/([A-Za-z0-9_]+)', 1)) AS command,
    count(*) AS uses, count(DISTINCT chat_id) AS chats
FROM $chat_messages
WHERE command <> ''
GROUP BY ALL

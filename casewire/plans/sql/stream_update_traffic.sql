SELECT date_trunc('hour', sent_at) AS hour_start, kind,
    count(DISTINCT update_id) AS updates, count(DISTINCT chat_id) AS chats
FROM update_log
WHERE sent_at IS NOT NULL
GROUP BY ALL

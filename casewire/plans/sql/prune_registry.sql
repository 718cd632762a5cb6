SELECT DISTINCT chat_id, http_status IS DISTINCT FROM 403 AS kept, sent_at AS decided_at
FROM subscribers
LEFT JOIN (
    FROM send_attempts
    WHERE http_status IN (200, 403)
    QUALIFY row_number() OVER (PARTITION BY chat_id ORDER BY sent_at DESC, attempt_id DESC) = 1
) USING (chat_id)
WHERE chat_id IS NOT NULL

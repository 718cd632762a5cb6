-- Each message that has a chat and a time, once.
SELECT DISTINCT update_id, chat_id, sent_at, text
FROM update_log
WHERE kind = 'message' AND chat_id IS NOT NULL AND sent_at IS NOT NULL

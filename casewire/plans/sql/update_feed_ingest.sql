SELECT poll_id, polled_at, pos, chat_id, update_id, text
FROM $feed_entries
WHERE kind = 'message' AND chat_id IS NOT NULL

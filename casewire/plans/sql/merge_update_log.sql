SELECT DISTINCT update_id, kind, chat_id, text, false AS is_new FROM update_log
UNION ALL
SELECT update_id, kind, chat_id, text, true
FROM $feed_entries ANTI JOIN update_log USING (update_id)
WHERE update_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY polled_at, poll_id, pos) = 1

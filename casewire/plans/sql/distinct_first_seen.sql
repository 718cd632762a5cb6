SELECT chat_id, polled_at, poll_id, pos
FROM $update_feed_ingest
QUALIFY row_number() OVER (PARTITION BY chat_id ORDER BY polled_at, poll_id, pos) = 1

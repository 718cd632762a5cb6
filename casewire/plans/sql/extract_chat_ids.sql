SELECT poll_id, pos, chat_id FROM $update_feed_ingest

SELECT chat_id FROM $update_feed_ingest EXCEPT SELECT chat_id FROM subscribers

SELECT chat_id FROM $sync_subscribers

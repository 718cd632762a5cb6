SELECT chat_id FROM $sync_subscribers WHERE chat_id IS NOT NULL

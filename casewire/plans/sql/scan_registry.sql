SELECT chat_id FROM subscribers

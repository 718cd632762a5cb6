SELECT DISTINCT coalesce(current_chat_id, chat_id) AS chat_id FROM $resolve_chat_moves

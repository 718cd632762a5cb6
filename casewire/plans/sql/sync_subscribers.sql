SELECT chat_id, false AS is_new FROM subscribers
UNION ALL
SELECT chat_id, true FROM $new_subscribers

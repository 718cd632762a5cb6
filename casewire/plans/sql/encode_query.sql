SELECT report_date, chat_id,
    'chat_id=' || chat_id || '&text=' || replace(url_encode(text), '%20', '+') AS request
FROM outbox

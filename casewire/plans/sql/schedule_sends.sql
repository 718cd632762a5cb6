SELECT report_date, chat_id,
    report_date + 1 + TIME '05:55:00'
        + to_seconds((row_number() OVER (PARTITION BY report_date ORDER BY chat_id) - 1) // 30)
        AS send_at
FROM (SELECT DISTINCT report_date, chat_id FROM outbox)

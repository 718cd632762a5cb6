SELECT report_date, chat_id,
    CASE
        WHEN bool_or(http_status = 200) THEN 'delivered'
        WHEN bool_or(http_status IN (400, 403)) THEN 'refused'
        WHEN count(attempt_id) > 0 THEN 'failing'
        ELSE 'waiting'
    END AS outcome,
    count(DISTINCT attempt_id) AS attempts,
    min(sent_at) FILTER (http_status = 200) AS delivered_at
FROM outbox LEFT JOIN send_attempts USING (report_date, chat_id)
GROUP BY report_date, chat_id

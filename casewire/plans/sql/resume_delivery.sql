SELECT report_date, chat_id, text, count(DISTINCT attempt_id) AS earlier_attempts
FROM outbox LEFT JOIN send_attempts USING (report_date, chat_id)
GROUP BY ALL
HAVING count(*) FILTER (http_status IN (200, 400, 403)) = 0

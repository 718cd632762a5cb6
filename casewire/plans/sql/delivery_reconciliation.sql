WITH tried AS (
    SELECT report_date, chat_id, count(DISTINCT attempt_id) FILTER (http_status = 200) AS successes
    FROM send_attempts
    GROUP BY ALL
)
SELECT report_date, count(text) AS queued,
    count(text) FILTER (successes >= 1) AS delivered,
    count(text) FILTER (successes >= 2) AS delivered_again,
    count(text) FILTER (successes = 0) AS failed,
    count(text) FILTER (successes IS NULL) AS untried,
    count(*) - count(text) AS unqueued
FROM (SELECT DISTINCT * FROM outbox) FULL JOIN tried USING (report_date, chat_id)
GROUP BY report_date

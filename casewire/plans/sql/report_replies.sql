WITH deliveries AS (FROM send_attempts WHERE http_status = 200),
replies AS (
    SELECT d.report_date, m.chat_id, (epoch_us(m.sent_at) - epoch_us(d.sent_at)) / 1e6 AS delay
    FROM $chat_messages m
    JOIN deliveries d ON d.chat_id = m.chat_id AND d.sent_at <= m.sent_at
    QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY d.sent_at DESC, attempt_id DESC) = 1
), reach AS (
    SELECT report_date, count(DISTINCT chat_id) AS reached_chats FROM deliveries GROUP BY ALL
)
SELECT report_date, reached_chats, count(delay) AS replies,
    count(DISTINCT chat_id) AS replying_chats, avg(delay) AS mean_delay_seconds
FROM reach LEFT JOIN (FROM replies WHERE delay <= 86400) USING (report_date)
GROUP BY ALL

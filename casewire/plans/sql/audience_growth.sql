WITH marked AS (
    SELECT chat_id, sent_at::DATE AS activity_date,
        sent_at::DATE = min(sent_at::DATE) OVER (PARTITION BY chat_id) AS is_first,
        EXISTS (FROM subscribers s WHERE s.chat_id = m.chat_id) AS is_registered
    FROM $chat_messages m
), daily AS (
    SELECT activity_date, count(*) AS messages, count(DISTINCT chat_id) AS active_chats,
        count(DISTINCT chat_id) FILTER (is_first) AS new_chats,
        count(DISTINCT chat_id) FILTER (is_first AND NOT is_registered) AS unregistered_chats
    FROM marked
    GROUP BY activity_date
)
SELECT *, (sum(new_chats) OVER (ORDER BY activity_date))::BIGINT AS total_chats FROM daily

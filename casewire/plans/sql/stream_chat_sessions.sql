WITH gaps AS (
    SELECT *,
        sent_at > lag(sent_at) OVER (PARTITION BY chat_id ORDER BY sent_at) + INTERVAL 30 MINUTES
            AS after_silence
    FROM $chat_messages
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY chat_id ORDER BY sent_at) AS n
    FROM gaps
)
SELECT chat_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS messages
FROM numbered
GROUP BY chat_id, n

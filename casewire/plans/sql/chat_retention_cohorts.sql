WITH weeks AS (
    SELECT chat_id, date_trunc('week', sent_at)::DATE AS active_week,
        min(active_week) OVER (PARTITION BY chat_id) AS cohort_week
    FROM $chat_messages
), sizes AS (
    SELECT cohort_week, count(DISTINCT chat_id) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT cohort_week, (active_week - cohort_week) // 7 AS weeks_since,
    count(DISTINCT chat_id) AS active_chats, cohort_size, active_chats / cohort_size AS retention
FROM weeks JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size

WITH commands AS (
    SELECT chat_id, update_id, lower(regexp_extract(text, '^/([A-Za-z0-9_]+)', 1)) AS command
    FROM $chat_messages
    WHERE command IN ('start', 'stop')
), stopped AS (
    SELECT chat_id FROM commands GROUP BY chat_id HAVING arg_max(command, update_id) = 'stop'
)
SELECT chat_id,
    count(*) FILTER (held_in = 'registry') AS registry_rows,
    count(*) FILTER (held_in = 'updates') AS update_rows,
    count(*) FILTER (held_in = 'outbox') AS outbox_rows,
    count(*) FILTER (held_in = 'attempts') AS attempt_rows
FROM (
    SELECT chat_id, 'registry' AS held_in FROM subscribers
    UNION ALL SELECT chat_id, 'updates' FROM update_log
    UNION ALL SELECT chat_id, 'outbox' FROM outbox
    UNION ALL SELECT chat_id, 'attempts' FROM send_attempts
)
ANTI JOIN stopped USING (chat_id)
WHERE chat_id IS NOT NULL
GROUP BY chat_id

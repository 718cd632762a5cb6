WITH RECURSIVE moves AS (
    SELECT chat_id AS origin, arg_max(migrate_to_chat_id, update_id) AS target
    FROM update_log
    WHERE chat_id IS NOT NULL AND migrate_to_chat_id IS NOT NULL
    GROUP BY chat_id
), walks AS (
    SELECT DISTINCT chat_id, [chat_id] AS visited FROM subscribers WHERE chat_id IS NOT NULL
    UNION ALL
    SELECT chat_id, list_append(visited, target)
    FROM walks JOIN moves ON origin = visited[-1]
    WHERE NOT list_contains(visited, target)
)
SELECT chat_id, max(visited[-1]) FILTER (origin IS NULL) AS current_chat_id,
    max(len(visited) - 1) FILTER (origin IS NULL) AS hops
FROM walks LEFT JOIN moves ON origin = visited[-1]
GROUP BY chat_id

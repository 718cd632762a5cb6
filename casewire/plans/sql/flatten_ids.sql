SELECT chat_id, count(*) FILTER (in_registry) AS registry_cells,
    count(*) FILTER (NOT in_registry) AS log_cells
FROM (
    SELECT chat_id, true AS in_registry FROM subscribers
    UNION ALL
    SELECT unnest([chat_id, sender_id, migrate_to_chat_id]), false FROM update_log
)
WHERE chat_id IS NOT NULL
GROUP BY chat_id

WITH feed AS (
    SELECT DISTINCT chat_id, polled_at <= TIMESTAMP '2021-03-05 05:55:00' AS early
    FROM $update_feed_ingest
), first_run AS (
    SELECT chat_id, bool_and(from_feed) AS is_new
    FROM (
        SELECT chat_id, false AS from_feed FROM subscribers WHERE chat_id IS NOT NULL
        UNION ALL SELECT chat_id, true FROM feed WHERE early
    )
    GROUP BY chat_id
), second_run AS (
    SELECT chat_id, bool_and(from_feed) AS is_new
    FROM (
        (
            WITH subscribers AS (SELECT chat_id FROM first_run)
            SELECT chat_id, false AS from_feed FROM $prune_registry WHERE kept
        )
        UNION ALL SELECT chat_id, true FROM feed WHERE NOT early
    )
    GROUP BY chat_id
), reports AS (
    WITH case_snapshots AS $snapshot_csv_ingest
    SELECT * FROM $report_backfill
)
SELECT report_date, chat_id, is_new, text
FROM (
    SELECT DATE '2021-03-04' AS report_date, * FROM first_run
    UNION ALL SELECT DATE '2021-03-05', * FROM second_run
)
JOIN reports USING (report_date)

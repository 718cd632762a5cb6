SELECT DISTINCT DATE '2021-03-04' AS report_date, chat_id, is_new,
    (SELECT text FROM $daily_report_from_files) AS text
FROM $sync_subscribers
WHERE chat_id IS NOT NULL

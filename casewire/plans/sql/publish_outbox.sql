SELECT * FROM outbox WHERE report_date <> DATE '2021-03-04'
UNION ALL
SELECT DISTINCT DATE '2021-03-04', chat_id, (SELECT text FROM $daily_report)
FROM subscribers
WHERE chat_id IS NOT NULL

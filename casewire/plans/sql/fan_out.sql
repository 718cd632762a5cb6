SELECT DISTINCT DATE '2021-03-04' AS report_date, chat_id, (SELECT text FROM $daily_report) AS text
FROM $all_recipients

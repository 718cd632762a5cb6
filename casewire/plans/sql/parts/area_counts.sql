-- An area's count on a day is the largest that it reported.
SELECT combined_key, report_date, max(confirmed) AS confirmed
FROM case_snapshots
WHERE combined_key IS NOT NULL AND confirmed IS NOT NULL
GROUP BY ALL

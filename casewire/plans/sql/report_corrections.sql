WITH merged AS $merged_history,
was AS (SELECT report_date, text AS old_text FROM $report_message),
is_now AS (
    WITH case_snapshots AS (SELECT * FROM merged)
    SELECT report_date, text AS new_text FROM $report_message
)
SELECT report_date, old_text, new_text
FROM was FULL JOIN is_now USING (report_date)
WHERE old_text IS DISTINCT FROM new_text

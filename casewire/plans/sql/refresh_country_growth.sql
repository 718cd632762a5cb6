WITH merged AS $merged_history,
was AS (SELECT report_date, country_region, confirmed_add AS old_growth FROM $country_progress),
is_now AS (
    WITH case_snapshots AS (SELECT * FROM merged)
    SELECT report_date, country_region, confirmed_add AS new_growth FROM $country_progress
)
SELECT report_date, country_region, old_growth, new_growth,
    CASE
        WHEN old_growth IS NULL THEN 'insert' WHEN new_growth IS NULL THEN 'delete' ELSE 'update'
    END AS change_type
FROM was FULL JOIN is_now USING (report_date, country_region)
WHERE old_growth IS DISTINCT FROM new_growth

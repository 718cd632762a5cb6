WITH sides AS (
    SELECT *, true AS is_landed FROM $snapshot_csv_ingest
    UNION ALL BY NAME
    SELECT *, false AS is_landed FROM case_snapshots
)
SELECT report_date, combined_key,
    CASE
        WHEN bool_and(is_landed) THEN 'added' WHEN bool_or(is_landed) THEN 'changed' ELSE 'removed'
    END AS change_type,
    max(confirmed) FILTER (NOT is_landed) AS stored_confirmed,
    max(confirmed) FILTER (is_landed) AS landed_confirmed,
    max(deaths) FILTER (NOT is_landed) AS stored_deaths,
    max(deaths) FILTER (is_landed) AS landed_deaths
FROM sides
WHERE combined_key IS NOT NULL
    AND report_date IN (
        SELECT report_date FROM sides GROUP BY 1 HAVING count(DISTINCT is_landed) = 2
    )
GROUP BY report_date, combined_key
HAVING change_type <> 'changed'
    OR stored_confirmed IS DISTINCT FROM landed_confirmed
    OR stored_deaths IS DISTINCT FROM landed_deaths

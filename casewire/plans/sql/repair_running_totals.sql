SELECT *, repaired - lag(repaired) OVER (PARTITION BY combined_key ORDER BY report_date)
    AS new_cases
FROM (
    SELECT *, min(confirmed) OVER (PARTITION BY combined_key ORDER BY report_date DESC) AS repaired
    FROM $area_counts
)

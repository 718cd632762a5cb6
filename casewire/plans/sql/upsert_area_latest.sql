SELECT combined_key, min(report_date) OVER (PARTITION BY combined_key) AS first_date,
    report_date, confirmed, deaths, recovered, active
FROM case_snapshots
WHERE combined_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY combined_key
    ORDER BY report_date DESC, confirmed DESC, deaths DESC, recovered DESC, active DESC
) = 1

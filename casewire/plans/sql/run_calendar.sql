WITH runs AS (
    SELECT unnest(generate_series(min(report_date) + 1, max(report_date) + 1, INTERVAL 1 DAY))::DATE
        AS run_date
    FROM case_snapshots
)
SELECT run_date,
    strftime(run_date - 1, '%m-%d-%Y.csv') AS current_file,
    strftime(run_date - 2, '%m-%d-%Y.csv') AS previous_file,
    strftime(run_date - 1, '%d-%m-%Y') AS label,
    (SELECT count(*) FROM case_snapshots WHERE report_date = run_date - 1) AS current_rows,
    (SELECT count(*) FROM case_snapshots WHERE report_date = run_date - 2) AS previous_rows,
    run_date - 1 IN (SELECT report_date FROM case_snapshots)
        AND run_date - 2 IN (SELECT report_date FROM case_snapshots) AS ready
FROM runs

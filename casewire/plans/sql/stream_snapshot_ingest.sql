WITH case_snapshots AS $snapshot_csv_ingest
SELECT *
FROM (SELECT report_date, country_region, count(*) AS row_count FROM case_snapshots GROUP BY ALL)
JOIN $sum_by_key USING (report_date, country_region)

WITH case_snapshots AS $snapshot_csv_ingest
SELECT * FROM $daily_report

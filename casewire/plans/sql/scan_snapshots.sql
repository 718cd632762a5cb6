SELECT * EXCLUDE (file_path)
FROM $snapshot_csv_ingest
WHERE report_date IN (DATE '2021-03-03', DATE '2021-03-04')

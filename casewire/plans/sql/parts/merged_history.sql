-- The history in which the landed days take the place of the stored ones.
WITH landed AS (SELECT * EXCLUDE (file_path) FROM $snapshot_csv_ingest)
SELECT *, true AS is_landed FROM landed
UNION ALL BY NAME
SELECT *, false AS is_landed FROM case_snapshots ANTI JOIN landed USING (report_date)

SELECT * FROM case_snapshots WHERE report_date IN (DATE '2021-03-03', DATE '2021-03-04')

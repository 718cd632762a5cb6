SELECT * FROM $report_message WHERE report_date = DATE '2021-03-04'

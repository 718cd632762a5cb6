SELECT * FROM $report_message

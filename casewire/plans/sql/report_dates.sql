SELECT run_date, current_file, previous_file, label FROM $run_calendar WHERE current_rows > 0

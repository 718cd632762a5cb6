SELECT * EXCLUDE (confirmed_add, deaths_add, recovered_add, active_add, case_fatality_ratio_change)
FROM $country_progress
WHERE report_date = DATE '2021-03-04'

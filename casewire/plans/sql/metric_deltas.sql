SELECT report_date, country_region, confirmed_add, deaths_add, recovered_add, active_add
FROM $country_progress

SELECT report_date, country_region, case_fatality_ratio_change FROM $country_progress

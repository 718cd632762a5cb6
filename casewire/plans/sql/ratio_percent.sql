SELECT report_date, country_region, deaths, confirmed, case_fatality_ratio
FROM $country_daily_rollup

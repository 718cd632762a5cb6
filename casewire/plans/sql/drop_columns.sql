SELECT report_date, country_region, confirmed, deaths, recovered, active FROM case_snapshots

SELECT report_date, country_region, position FROM $country_ranking

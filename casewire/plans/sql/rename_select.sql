SELECT report_date, position, country_region AS Country, confirmed_add AS Growth
FROM $country_ranking

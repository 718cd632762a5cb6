SELECT *
FROM $country_ranking
WHERE report_date = DATE '2021-03-04' AND position < 10

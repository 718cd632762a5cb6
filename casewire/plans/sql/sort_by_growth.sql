SELECT position, country_region, confirmed_add, recovered_add, deaths_add, active_add
FROM $country_ranking
WHERE report_date = DATE '2021-03-04'
ORDER BY position

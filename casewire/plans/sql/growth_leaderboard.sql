SELECT position, country_region AS country, confirmed_add AS growth,
    recovered_add, deaths_add, active_add
FROM $country_ranking
WHERE report_date = DATE '2021-03-04' AND position < 10

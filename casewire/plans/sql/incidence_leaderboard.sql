SELECT report_date,
    row_number() OVER (
        PARTITION BY report_date ORDER BY confirmed_add / population DESC, country_region
    ) - 1 AS position,
    country_region, confirmed_add AS growth, population,
    confirmed_add / population * 100000 AS per_100k
FROM $country_progress
JOIN (
    SELECT country_region, sum(population)::BIGINT AS population
    FROM areas WHERE population > 0 GROUP BY ALL
) USING (country_region)
QUALIFY position < 10

-- Every country's progress with its place on the day.
SELECT *, row_number() OVER (
    PARTITION BY report_date
    ORDER BY confirmed_add DESC, recovered_add DESC, deaths_add DESC, active_add DESC,
        country_region
) - 1 AS position
FROM $country_progress

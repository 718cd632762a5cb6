WITH weeks AS (
    SELECT date_trunc('week', report_date)::DATE AS week_start, country_region,
        count(*) AS days_reported, max(report_date) AS closing_date,
        arg_max(confirmed, report_date) AS confirmed, arg_max(deaths, report_date) AS deaths
    FROM $sum_by_key
    GROUP BY ALL
)
SELECT x.*, x.confirmed - y.confirmed AS confirmed_add, x.deaths - y.deaths AS deaths_add,
    if(y.confirmed > z.confirmed, confirmed_add / (y.confirmed - z.confirmed), NULL)
        AS growth_factor
FROM weeks x
LEFT JOIN weeks y ON x.country_region = y.country_region AND x.week_start = y.week_start + 7
LEFT JOIN weeks z ON x.country_region = z.country_region AND x.week_start = z.week_start + 14

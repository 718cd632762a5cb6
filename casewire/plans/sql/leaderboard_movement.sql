WITH ranked AS $country_ranking,
leaders AS (
    SELECT x.report_date, x.country_region, x.position, x.confirmed_add AS growth,
        y.position AS previous_position
    FROM ranked x
    LEFT JOIN ranked y ON x.country_region = y.country_region AND x.report_date = y.report_date + 1
    WHERE x.position < 10
)
SELECT *,
    1 + report_date - max(report_date) FILTER (coalesce(previous_position, 10) >= 10)
        OVER (PARTITION BY country_region ORDER BY report_date) AS streak_days
FROM leaders

WITH named AS (
    SELECT s.*, coalesce(
        (
            SELECT min(current_name) FROM countries c
            WHERE lower(trim(c.country_region, ' ')) = lower(trim(s.country_region, ' '))
        ),
        s.country_region
    ) AS country
    FROM case_snapshots s
    WHERE country_region IS NOT NULL
), totals AS (
    SELECT report_date, country, coalesce(sum(confirmed), 0)::BIGINT AS confirmed,
        count(DISTINCT country_region) AS spellings
    FROM named
    GROUP BY ALL
)
SELECT x.*, x.confirmed - y.confirmed AS growth
FROM totals x
LEFT JOIN totals y ON x.country = y.country AND x.report_date = y.report_date + 1

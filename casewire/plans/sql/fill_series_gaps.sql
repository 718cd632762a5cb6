WITH counts AS $area_counts,
calendar AS (
    SELECT combined_key,
        unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
            AS report_date
    FROM counts
    GROUP BY combined_key
)
SELECT d.combined_key, d.report_date, confirmed, d.report_date - c.report_date AS age_days
FROM calendar d
ASOF JOIN counts c ON d.combined_key = c.combined_key AND d.report_date >= c.report_date

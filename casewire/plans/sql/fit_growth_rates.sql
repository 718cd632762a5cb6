SELECT *, if(daily_rate > 0.0001, ln(2) / daily_rate, NULL) AS doubling_days
FROM (
    SELECT combined_key, date_trunc('week', report_date)::DATE AS week_start, count(*) AS points,
        regr_slope(ln(confirmed), isodow(report_date)) AS daily_rate
    FROM $area_counts
    WHERE confirmed > 0
    GROUP BY ALL
)
WHERE points >= 3

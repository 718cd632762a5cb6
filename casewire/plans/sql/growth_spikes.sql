SELECT combined_key, report_date, if(growth < 0, 'drop', 'spike') AS kind, growth, baseline
FROM (
    SELECT *, if(count(*) OVER recent >= 7, median(growth::DOUBLE) OVER recent, NULL) AS baseline
    FROM $area_growth
    WINDOW recent AS (
        PARTITION BY combined_key ORDER BY report_date
        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
WHERE growth < 0 OR (growth >= 50 AND growth > 5 * baseline)

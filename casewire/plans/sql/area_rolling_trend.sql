SELECT combined_key, report_date, growth, count(*) OVER recent AS days_counted,
    avg(growth) OVER recent AS mean_growth,
    if(population > 0, mean_growth / population * 100000, NULL) AS mean_per_100k
FROM $area_growth
LEFT JOIN areas USING (combined_key)
WINDOW recent AS (PARTITION BY combined_key ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING)

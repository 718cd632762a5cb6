WITH counts AS $area_counts,
stretches AS (
    SELECT x.*,
        count(*) FILTER (y.confirmed IS NULL)
            OVER (PARTITION BY x.combined_key ORDER BY x.report_date) AS stretch
    FROM counts x
    LEFT JOIN counts y ON x.combined_key = y.combined_key
        AND x.report_date = y.report_date + 1 AND x.confirmed = y.confirmed
)
SELECT combined_key, min(report_date) AS first_date, max(report_date) AS last_date,
    count(*) AS day_count, confirmed,
    max(report_date) = (SELECT max(report_date) FROM case_snapshots) AS ongoing
FROM stretches
GROUP BY combined_key, stretch, confirmed
HAVING count(*) >= 7

WITH counts AS (
    SELECT report_date, country_region, combined_key, max(confirmed) AS n
    FROM case_snapshots WHERE confirmed IS NOT NULL GROUP BY ALL
), rises AS (
    SELECT x.*, x.n - y.n AS growth,
        sum(x.n - y.n) OVER (PARTITION BY x.report_date, x.country_region) AS whole
    FROM counts x
    JOIN counts y ON x.country_region = y.country_region
        AND x.combined_key = y.combined_key AND x.report_date = y.report_date + 1
)
SELECT report_date, country_region,
    row_number() OVER (
        PARTITION BY report_date, country_region ORDER BY growth DESC, combined_key
    ) - 1 AS position,
    combined_key, growth, if(whole > 0, growth / whole * 100, NULL) AS share_percent
FROM rises
QUALIFY position < 3

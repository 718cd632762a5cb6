WITH counts AS (
    SELECT report_date, country_region, combined_key, max(confirmed) AS n
    FROM case_snapshots
    WHERE combined_key IS NOT NULL AND confirmed IS NOT NULL
    GROUP BY ALL
), parts AS (
    SELECT report_date, country_region, sum(x.n - y.n) AS stayed,
        sum(x.n) FILTER (y.n IS NULL) AS came, sum(y.n) FILTER (x.n IS NULL) AS went
    FROM counts x
    FULL JOIN (SELECT * REPLACE (report_date + 1 AS report_date) FROM counts) y
        USING (report_date, country_region, combined_key)
    GROUP BY ALL
)
SELECT report_date, country_region, confirmed_add AS growth,
    coalesce(stayed, 0)::BIGINT AS continuing, coalesce(came, 0)::BIGINT AS entered,
    coalesce(went, 0)::BIGINT AS departed, growth - continuing - entered + departed AS remainder
FROM $country_progress
LEFT JOIN parts USING (report_date, country_region)

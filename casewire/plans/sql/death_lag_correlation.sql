WITH figures AS (
    SELECT report_date, country_region, combined_key, max(confirmed) AS c, max(deaths) AS d
    FROM case_snapshots
    GROUP BY ALL
    HAVING c IS NOT NULL AND d IS NOT NULL
), daily AS (
    SELECT x.report_date, x.country_region, sum(x.c - y.c) AS cases, sum(x.d - y.d) AS deaths
    FROM figures x
    JOIN figures y ON x.country_region = y.country_region
        AND x.combined_key = y.combined_key AND x.report_date = y.report_date + 1
    GROUP BY ALL
)
SELECT x.country_region, y.report_date - x.report_date AS lag_days, count(*) AS pairs,
    if(count(DISTINCT x.cases) > 1 AND count(DISTINCT y.deaths) > 1, corr(x.cases, y.deaths), NULL)
        AS correlation
FROM daily x
JOIN daily y ON x.country_region = y.country_region
    AND y.report_date - x.report_date BETWEEN 0 AND 28
GROUP BY 1, 2
HAVING pairs >= 14

WITH placed AS (
    SELECT report_date, coalesce(continent, 'Unknown') AS land_mass, country_region AS country,
        coalesce(province_state, 'Unknown') AS province, confirmed, deaths,
        unnest([1, 2, 3, 4]) AS detail
    FROM case_snapshots LEFT JOIN countries USING (country_region)
    WHERE country_region IS NOT NULL
), sums AS (
    SELECT report_date, ['world', 'continent', 'country', 'province'][detail] AS grain,
        if(detail >= 2, land_mass, '') AS continent, if(detail >= 3, country, '') AS country_region,
        if(detail >= 4, province, '') AS province_state,
        coalesce(sum(confirmed), 0)::BIGINT AS confirmed, coalesce(sum(deaths), 0)::BIGINT AS deaths
    FROM placed
    GROUP BY ALL
)
SELECT *, deaths / nullif(confirmed, 0) * 100 AS case_fatality_ratio FROM sums

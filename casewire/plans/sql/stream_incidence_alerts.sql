SELECT combined_key, threshold, report_date AS first_date, confirmed
FROM case_snapshots
JOIN (
    SELECT combined_key, population, unnest([1000, 2000, 5000])::BIGINT AS threshold FROM areas
) USING (combined_key)
WHERE population > 0 AND confirmed::HUGEINT * 100000 >= threshold * population::HUGEINT
QUALIFY row_number() OVER (
    PARTITION BY combined_key, threshold ORDER BY report_date, confirmed DESC
) = 1

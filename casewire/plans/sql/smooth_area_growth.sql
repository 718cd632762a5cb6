WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY combined_key ORDER BY report_date) AS step
    FROM $area_growth
), states AS (
    SELECT *, growth::DOUBLE AS smoothed, 0::DOUBLE AS trend FROM steps WHERE step = 1
    UNION ALL
    SELECT n.*, 0.3 * n.growth::DOUBLE + 0.7 * (s.smoothed + s.trend) AS new_level,
        0.1 * (new_level - s.smoothed) + 0.9 * s.trend
    FROM states s JOIN steps n ON n.combined_key = s.combined_key AND n.step = s.step + 1
)
SELECT combined_key, report_date, growth, smoothed, trend FROM states

-- All pairs of located areas within 15 km, with the week's growth of both.
WITH located AS (
    SELECT a.combined_key, radians(lat) AS phi, radians(long_) AS lam, population,
        x.confirmed - y.confirmed AS growth
    FROM areas a
    JOIN $area_counts x ON x.combined_key = a.combined_key AND x.report_date = DATE '2021-03-04'
    JOIN $area_counts y ON y.combined_key = a.combined_key AND y.report_date = DATE '2021-02-25'
    WHERE population > 0 AND abs(lat) <= 90 AND abs(long_) <= 180 AND (lat <> 0 OR long_ <> 0)
)
SELECT a.combined_key, a.growth, a.population,
    b.combined_key AS near_key, b.growth AS near_growth, b.population AS near_population
FROM located a
JOIN located b ON 2 * 6371 * asin(least(1, sqrt(
    sin((a.phi - b.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ** 2
))) <= 15

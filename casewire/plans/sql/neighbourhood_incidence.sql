SELECT combined_key, count(*) AS area_count, sum(near_growth)::BIGINT AS growth,
    sum(near_population)::BIGINT AS population,
    sum(near_growth) / sum(near_population) * 100000 AS per_100k
FROM $near_areas
GROUP BY combined_key

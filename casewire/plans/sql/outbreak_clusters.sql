WITH RECURSIVE links AS MATERIALIZED (
    FROM $near_areas WHERE growth * 1000 >= population AND near_growth * 1000 >= near_population
), reached AS (
    SELECT combined_key, near_key, near_growth FROM links
    UNION
    SELECT r.combined_key, l.near_key, l.near_growth
    FROM reached r JOIN links l ON l.combined_key = r.near_key
)
SELECT combined_key, min(near_key) AS cluster_id, count(*) AS cluster_areas,
    sum(near_growth)::BIGINT AS cluster_growth
FROM reached
GROUP BY combined_key

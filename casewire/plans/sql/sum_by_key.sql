SELECT report_date, country_region,
    coalesce(sum(confirmed), 0)::BIGINT AS confirmed, coalesce(sum(deaths), 0)::BIGINT AS deaths,
    coalesce(sum(recovered), 0)::BIGINT AS recovered, coalesce(sum(active), 0)::BIGINT AS active
FROM case_snapshots
WHERE country_region IS NOT NULL
GROUP BY ALL

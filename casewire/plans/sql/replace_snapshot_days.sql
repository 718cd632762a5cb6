SELECT report_date,
    CASE
        WHEN NOT is_landed THEN 'kept'
        WHEN report_date IN (SELECT report_date FROM case_snapshots) THEN 'replaced'
        ELSE 'added'
    END AS outcome,
    count(*) AS row_count, count(DISTINCT combined_key) AS area_count,
    coalesce(sum(confirmed), 0)::BIGINT AS confirmed, coalesce(sum(deaths), 0)::BIGINT AS deaths,
    coalesce(sum(recovered), 0)::BIGINT AS recovered, coalesce(sum(active), 0)::BIGINT AS active
FROM $merged_history
GROUP BY report_date, is_landed

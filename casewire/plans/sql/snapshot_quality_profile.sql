SELECT report_date, count(*) AS row_count,
    count(*) FILTER (s.country_region IS NULL) AS no_country,
    count(*) FILTER (list_count([confirmed, deaths, recovered, active]) < 4) AS missing_count,
    count(*) FILTER (least(confirmed, deaths, recovered, active) < 0) AS negative_count,
    count(*) FILTER (deaths > confirmed) AS deaths_over_confirmed,
    count(*) FILTER (active <> confirmed::HUGEINT - deaths - recovered) AS active_mismatch,
    count(*) FILTER (a.combined_key IS NULL) AS unknown_area,
    count(s.combined_key) - count(DISTINCT s.combined_key) AS surplus_rows
FROM case_snapshots s
LEFT JOIN areas a ON a.combined_key = s.combined_key
GROUP BY report_date

SELECT *, deaths / nullif(confirmed, 0) * 100 AS case_fatality_ratio FROM $sum_by_key

SELECT report_date, combined_key,
    CASE
        WHEN regexp_full_match(last_update, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
            THEN try_strptime(replace(last_update, 'T', ' '), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(last_update, '\d\d?/\d\d?/\d\d \d\d?:\d\d')
            THEN try_strptime(regexp_replace(last_update, '(\d\d) ', '20\1 '), '%m/%d/%Y %H:%M')
    END AS updated_at,
    confirmed, deaths, recovered, active,
    count(*) OVER (PARTITION BY report_date, combined_key) AS copies
FROM case_snapshots
WHERE combined_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY report_date, combined_key
    ORDER BY updated_at DESC, confirmed DESC, deaths DESC, recovered DESC, active DESC
) = 1

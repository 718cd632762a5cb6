WITH files AS (
    SELECT file_path, count(*) FILTER (line_no <> 0 AND line_text <> '') AS data_lines,
        try_strptime(
            regexp_extract(file_path, '(?:^|/)(\d\d-\d\d-\d{4})\.csv$', 1), '%m-%d-%Y'
        )::DATE AS report_date,
        [
            'FIPS', 'Admin2', 'Province_State', 'Country_Region', 'Last_Update', 'Lat', 'Long_',
            'Confirmed', 'Deaths', 'Recovered', 'Active', 'Combined_Key', 'Incident_Rate',
            'Case_Fatality_Ratio'
        ] AS required
    FROM snapshot_lines
    GROUP BY file_path
), headed AS (
    SELECT files.*, [coalesce(cell, '') FOR cell IN coalesce(cells, [])] AS header
    FROM files
    LEFT JOIN $line_cells h ON h.file_path = files.file_path AND line_no = 0
)
SELECT file_path, report_date,
    coalesce(array_to_string([n FOR n IN required IF NOT list_contains(header, n)], ','), '')
        AS missing_columns,
    len([n FOR n IN header IF NOT list_contains(required, n)]) AS extra_columns,
    data_lines,
    report_date IS NOT NULL AND list_has_all(header, required) AS accepted
FROM headed

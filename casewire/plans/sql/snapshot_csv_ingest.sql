WITH split AS $line_cells,
bound AS (
    SELECT l.file_path, report_date, [
        l.cells[list_position(h.cells, n)] FOR n IN [
            'FIPS', 'Admin2', 'Province_State', 'Country_Region', 'Last_Update', 'Lat', 'Long_',
            'Confirmed', 'Deaths', 'Recovered', 'Active', 'Combined_Key', 'Incident_Rate',
            'Case_Fatality_Ratio'
        ]
    ] AS cell
    FROM split l
    JOIN split h ON h.file_path = l.file_path AND h.line_no = 0
    JOIN $snapshot_file_audit f ON f.file_path = l.file_path
    WHERE accepted AND l.line_no <> 0 AND len(l.cells) <= len(h.cells)
), typed AS (
    SELECT *,
        [try_cast(regexp_extract(c, '^(-?\d+)(\.0+)?$', 1) AS BIGINT) FOR c IN cell] AS whole,
        [if(isfinite(try_cast(c AS DOUBLE)), try_cast(c AS DOUBLE), NULL) FOR c IN cell] AS number
    FROM bound
)
SELECT file_path, report_date, cell[1] AS fips, cell[2] AS admin2, cell[3] AS province_state,
    cell[4] AS country_region, cell[5] AS last_update, number[6] AS lat, number[7] AS long_,
    whole[8] AS confirmed, whole[9] AS deaths, whole[10] AS recovered, whole[11] AS active,
    cell[12] AS combined_key, number[13] AS incident_rate, number[14] AS case_fatality_ratio
FROM typed
WHERE len([
    i FOR i IN [8, 9, 10, 11] IF whole[i] IS NULL AND cell[i] NOT IN ('NA', 'N/A', 'NaN', 'null')
]) = 0

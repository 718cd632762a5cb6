SELECT report_date, concat_ws(
    chr(10) || chr(10),
    ' TOP_10 countries for the incidence of the COVID-19 ',
    'Report for: ' || strftime(report_date, '%d-%m-%Y'),
    coalesce(body, 'Country➨Growth' || chr(10))
) AS text
FROM (SELECT report_date FROM case_snapshots INTERSECT SELECT report_date + 1 FROM case_snapshots)
LEFT JOIN $assemble_table_text USING (report_date)

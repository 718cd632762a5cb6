SELECT report_date,
    'Country➨Growth' || chr(10) || string_agg(line || chr(10), '' ORDER BY position) AS body
FROM $delimited_line
WHERE position < 10
GROUP BY report_date

-- The unquoted cells of every non-empty line; null where a quote is left open.
SELECT file_path, line_no, CASE
    WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
        nullif(if(cell[1] = '"', replace(cell[2:-3], '""', '"'), cell[1:-2]), '')
        FOR cell IN regexp_extract_all(line, '("([^"]|"")*"|[^",][^,]*|),')
    ]
END AS cells
FROM (
    SELECT *, if(line_no = 0 AND line_text[1] = chr(65279), line_text[2:], line_text) || ',' AS line
    FROM snapshot_lines
)
WHERE line <> ','

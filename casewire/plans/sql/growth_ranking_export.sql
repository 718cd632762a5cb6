SELECT * FROM $delimited_line

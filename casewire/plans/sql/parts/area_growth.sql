-- An area's count minus that of the previous calendar day.
SELECT x.*, x.confirmed - y.confirmed AS growth
FROM $area_counts x
JOIN $area_counts y ON x.combined_key = y.combined_key AND x.report_date = y.report_date + 1

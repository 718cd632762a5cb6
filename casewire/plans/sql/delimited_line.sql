SELECT report_date, position,
    if(
        regexp_matches(country_region, '[➨"\r\n]'),
        '"' || replace(country_region, '"', '""') || '"',
        country_region
    ) || '➨' || confirmed_add AS line
FROM $country_ranking

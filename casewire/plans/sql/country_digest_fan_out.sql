WITH requests AS (
    SELECT chat_id, trim(arg_max(text, update_id)[10:], ' ') AS country
    FROM update_log SEMI JOIN subscribers USING (chat_id)
    WHERE kind = 'message' AND starts_with(text, '/country ')
    GROUP BY chat_id
)
SELECT DATE '2021-03-04' AS report_date, chat_id, country, confirmed_add, deaths_add
FROM requests
LEFT JOIN $country_progress p ON p.country_region = country AND p.report_date = DATE '2021-03-04'

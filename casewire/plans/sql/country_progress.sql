WITH totals AS $country_daily_rollup
SELECT x.report_date, x.country_region,
    x.confirmed AS confirmed_x, x.deaths AS deaths_x, x.recovered AS recovered_x,
    x.active AS active_x, x.case_fatality_ratio AS case_fatality_ratio_x,
    y.confirmed AS confirmed_y, y.deaths AS deaths_y, y.recovered AS recovered_y,
    y.active AS active_y, y.case_fatality_ratio AS case_fatality_ratio_y,
    x.confirmed - y.confirmed AS confirmed_add, x.deaths - y.deaths AS deaths_add,
    x.recovered - y.recovered AS recovered_add, x.active - y.active AS active_add,
    x.case_fatality_ratio - y.case_fatality_ratio AS case_fatality_ratio_change
FROM totals x
JOIN totals y ON x.country_region = y.country_region AND x.report_date = y.report_date + 1

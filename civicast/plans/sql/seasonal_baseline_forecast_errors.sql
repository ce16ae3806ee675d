-- uses: clean, us_holidays, calendar, agency_daily
WITH daily AS (
    SELECT agency_code, asof_date, requests AS requests_today, requests_next_1day AS requests_tomorrow,
           avg_requests_last_28day_dow AS baseline_today,
           lead(avg_requests_last_28day_dow) OVER (PARTITION BY agency_code ORDER BY asof_date) AS baseline_tomorrow
    FROM agency_daily
)
SELECT agency_code, asof_date, requests_today, requests_tomorrow, baseline_today, baseline_tomorrow,
    baseline_today - requests_today AS error_today,
    abs(baseline_today - requests_today) AS abs_error_today,
    abs(baseline_today - requests_today) / nullif(requests_today, 0) AS abs_pct_error_today,
    baseline_tomorrow - requests_tomorrow AS error_tomorrow,
    abs(baseline_tomorrow - requests_tomorrow) AS abs_error_tomorrow,
    abs(baseline_tomorrow - requests_tomorrow) / nullif(requests_tomorrow, 0) AS abs_pct_error_tomorrow
FROM daily WHERE asof_date >= DATE '2021-01-01'

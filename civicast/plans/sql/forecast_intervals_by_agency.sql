-- uses: clean, us_holidays, calendar, agency_daily, forecast_report
WITH ranked AS (
    SELECT r.*, (SELECT count(*) FROM forecast_report p WHERE p.agency_code = r.agency_code AND p.asof_date < r.asof_date
                 AND p.abs_error_tomorrow IS NOT NULL) AS past_errors,
        list_sort(list(abs_error_tomorrow) FILTER (abs_error_tomorrow IS NOT NULL) OVER (
            PARTITION BY agency_code ORDER BY asof_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS errors
    FROM forecast_report r
), sized AS (
    SELECT *, CASE WHEN past_errors > 0 THEN errors[(9 * past_errors + 9) // 10] END AS radius FROM ranked
)
SELECT agency_code, asof_date, predicted_requests_tomorrow, requests_tomorrow, past_errors, radius,
    predicted_requests_tomorrow - radius AS lower_bound, predicted_requests_tomorrow + radius AS upper_bound,
    abs_error_tomorrow <= radius AS covered
FROM sized

-- uses: clean, us_holidays, calendar, agency_daily, forecast_report
SELECT agency_code, month_date, CAST(count(*) AS BIGINT) AS days,
    CAST(count(error_tomorrow) AS BIGINT) AS scored_days,
    avg(abs_error_tomorrow) FILTER (WHERE error_tomorrow IS NOT NULL) AS mae_tomorrow,
    avg(error_tomorrow) FILTER (WHERE error_tomorrow IS NOT NULL) AS bias_tomorrow,
    avg(abs_pct_error_tomorrow) AS mape_tomorrow,
    avg(abs(baseline_tomorrow - requests_tomorrow)) AS baseline_mae_tomorrow
FROM forecast_report GROUP BY agency_code, month_date

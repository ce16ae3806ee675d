-- uses: clean, us_holidays, calendar, agency_daily, forecast_report
SELECT * FROM forecast_report

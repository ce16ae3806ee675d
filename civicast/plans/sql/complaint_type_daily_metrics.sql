-- uses: clean, us_holidays, calendar, complaint_daily
SELECT * FROM complaint_daily

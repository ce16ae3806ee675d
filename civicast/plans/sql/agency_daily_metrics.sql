-- uses: clean, us_holidays, calendar, agency_daily
SELECT * FROM agency_daily

-- uses: clean, us_holidays, calendar, citywide_daily
SELECT * FROM citywide_daily

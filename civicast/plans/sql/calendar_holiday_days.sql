-- uses: us_holidays, calendar
SELECT * FROM calendar

-- uses: us_holidays
SELECT * FROM us_holidays

us_holidays AS (
    SELECT region, holiday_name, primary_date, preholiday_days, postholiday_days
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY primary_date
            ORDER BY preholiday_days DESC NULLS LAST, holiday_name ASC NULLS LAST, postholiday_days ASC NULLS LAST) AS rn
        FROM holidays WHERE region = 'US'
    ) WHERE rn = 1
)

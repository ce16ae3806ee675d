-- uses: clean, us_holidays, calendar, agency_daily
WITH f AS (
    SELECT agency_code, asof_date, requests,
           avg(requests) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS prior_mean,
           stddev_samp(requests) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS prior_stddev,
           count(*) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS prior_rows
    FROM agency_daily
    WINDOW w AS (PARTITION BY agency_code ORDER BY asof_date)
)
SELECT agency_code, asof_date, requests, prior_mean, prior_stddev, (requests - prior_mean) / prior_stddev AS z_score
FROM f WHERE prior_rows = 28 AND prior_stddev > 0 AND (requests - prior_mean) / prior_stddev > 3

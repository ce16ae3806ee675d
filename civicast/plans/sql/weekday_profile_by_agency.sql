-- uses: clean, us_holidays, calendar, agency_daily
WITH p AS (
    SELECT agency_code, asof_dayofweek, CAST(count(*) AS BIGINT) AS days, avg(requests) AS mean_requests,
           sum(requests) AS s
    FROM agency_daily GROUP BY 1, 2
)
SELECT agency_code, asof_dayofweek, days, mean_requests,
       s / nullif(sum(s) OVER (PARTITION BY agency_code), 0) AS share
FROM p

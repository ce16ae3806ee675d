-- uses: us_holidays, calendar, zip5
WITH counts AS (
    SELECT incident_zip5, CAST(timezone('UTC', created_date) AS DATE) AS asof_date, count(*) AS requests
    FROM zip5 GROUP BY 1, 2
),
panel AS (
    SELECT k.incident_zip5, c.asof_date, CAST(coalesce(n.requests, 0) AS BIGINT) AS requests
    FROM (SELECT DISTINCT incident_zip5 FROM zip5) k CROSS JOIN calendar c
    LEFT JOIN counts n ON n.incident_zip5 = k.incident_zip5 AND n.asof_date = c.asof_date
),
f AS (
    SELECT incident_zip5, asof_date, requests,
        CAST(sum(requests) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_7day,
        CAST(sum(requests) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_28day,
        avg(requests) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS avg_requests_last_28day,
        avg(requests) OVER (w ROWS BETWEEN 56 PRECEDING AND 28 PRECEDING) AS avg_requests_prev_28day
    FROM panel WINDOW w AS (PARTITION BY incident_zip5 ORDER BY asof_date)
)
SELECT *, avg_requests_last_28day / nullif(avg_requests_prev_28day, 0) - 1 AS requests_pop_28day FROM f

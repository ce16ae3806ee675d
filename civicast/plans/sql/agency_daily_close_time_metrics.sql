-- uses: clean, us_holidays, calendar, agency_grid
WITH s AS (
    SELECT agency_code, CAST(timezone('UTC', created_date) AS DATE) AS asof_date,
           count(hours_to_close) AS closed_requests, coalesce(sum(hours_to_close), 0) AS total_hours
    FROM clean WHERE agency_code IS NOT NULL GROUP BY 1, 2
),
panel AS (
    SELECT g.agency_code, g.asof_date, CAST(coalesce(s.closed_requests, 0) AS BIGINT) AS closed_requests,
           CAST(coalesce(s.total_hours, 0) AS BIGINT) AS total_hours
    FROM agency_grid g LEFT JOIN s ON s.agency_code = g.agency_code AND s.asof_date = g.asof_date
)
SELECT agency_code, asof_date, closed_requests, total_hours,
    total_hours / nullif(closed_requests, 0) AS avg_hours_to_close,
    sum(total_hours) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
        / nullif(sum(closed_requests) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW), 0) AS avg_hours_to_close_last_28day
FROM panel WINDOW w AS (PARTITION BY agency_code ORDER BY asof_date)

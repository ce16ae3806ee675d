-- uses: clean, us_holidays, calendar, agency_grid
WITH opened AS (
    SELECT agency_code, CAST(timezone('UTC', created_date) AS DATE) AS asof_date, count(*) AS requests
    FROM clean WHERE agency_code IS NOT NULL GROUP BY 1, 2
),
closed AS (
    SELECT agency_code, CAST(timezone('UTC', closed_date) AS DATE) AS asof_date, count(*) AS closures
    FROM clean WHERE agency_code IS NOT NULL AND closed_date IS NOT NULL GROUP BY 1, 2
),
panel AS (
    SELECT g.agency_code, g.asof_date, CAST(coalesce(o.requests, 0) AS BIGINT) AS requests,
           CAST(coalesce(c.closures, 0) AS BIGINT) AS closures
    FROM agency_grid g
    LEFT JOIN opened o ON o.agency_code = g.agency_code AND o.asof_date = g.asof_date
    LEFT JOIN closed c ON c.agency_code = g.agency_code AND c.asof_date = g.asof_date
)
SELECT agency_code, asof_date, requests, closures,
    CAST(sum(closures) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS closures_last_7day,
    CAST(sum(closures) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS BIGINT) AS closures_last_28day,
    avg(closures) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS avg_closures_last_28day,
    requests - closures AS net_opened
FROM panel WINDOW w AS (PARTITION BY agency_code ORDER BY asof_date)

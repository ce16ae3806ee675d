-- uses: clean, us_holidays, calendar
WITH req AS (
    SELECT unique_key, max(agency_code) AS agency_code, min(created_date) AS opened, max(closed_date) AS closed
    FROM clean WHERE agency_code IS NOT NULL GROUP BY unique_key
),
valid AS (
    SELECT *, CASE WHEN closed IS NOT NULL AND closed < opened THEN NULL ELSE closed END AS closed_ok,
           closed IS NOT NULL AND closed < opened AS never_open
    FROM req
),
grid AS (
    SELECT k.agency_code, c.asof_date FROM (SELECT DISTINCT agency_code FROM req) k CROSS JOIN calendar c
)
SELECT g.agency_code, g.asof_date,
    CAST((SELECT count(*) FROM valid v WHERE v.agency_code = g.agency_code
            AND CAST(timezone('UTC', v.opened) AS DATE) = g.asof_date) AS BIGINT) AS opened_requests,
    CAST((SELECT count(*) FROM valid v WHERE v.agency_code = g.agency_code
            AND CAST(timezone('UTC', v.closed_ok) AS DATE) = g.asof_date) AS BIGINT) AS closed_requests,
    CAST((SELECT count(*) FROM valid v WHERE v.agency_code = g.agency_code AND NOT v.never_open
            AND CAST(timezone('UTC', v.opened) AS DATE) <= g.asof_date
            AND (v.closed_ok IS NULL OR CAST(timezone('UTC', v.closed_ok) AS DATE) > g.asof_date)) AS BIGINT) AS open_at_end
FROM grid g

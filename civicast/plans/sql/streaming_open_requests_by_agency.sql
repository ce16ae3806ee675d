-- uses: clean
WITH k AS (
    SELECT unique_key, max(agency_code) AS agency_code, count(closed_date) > 0 AS closed
    FROM clean WHERE agency_code IS NOT NULL GROUP BY unique_key
)
SELECT agency_code, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE NOT closed) AS BIGINT) AS open_requests
FROM k GROUP BY agency_code

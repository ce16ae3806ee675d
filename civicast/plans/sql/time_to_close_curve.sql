-- uses: clean
WITH requests AS (
    SELECT unique_key, max(agency_code) AS agency_code, min(created_date) AS opened, max(closed_date) AS closed,
           (SELECT max(created_date) FROM service_requests) AS last
    FROM clean WHERE agency_code IS NOT NULL GROUP BY unique_key
), ages AS (
    SELECT agency_code, coalesce(closed <= last, false) AS finished,
           date_sub('day', opened, CASE WHEN closed <= last THEN closed ELSE last END) AS days
    FROM requests WHERE closed IS NULL OR closed >= opened
), steps AS (
    SELECT agency_code, days, count(*) FILTER (finished) AS closed_requests,
           CAST(sum(count(*)) OVER (PARTITION BY agency_code ORDER BY days DESC) AS BIGINT) AS at_risk
    FROM ages GROUP BY agency_code, days
)
SELECT agency_code, days, at_risk, closed_requests,
       product(1 - closed_requests / at_risk) OVER (PARTITION BY agency_code ORDER BY days) AS share_still_open
FROM steps WHERE closed_requests > 0

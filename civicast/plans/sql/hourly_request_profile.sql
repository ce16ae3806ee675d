-- uses: clean
WITH h AS (
    SELECT agency_code, CAST(hour(timezone('UTC', created_date)) AS BIGINT) AS hour, CAST(count(*) AS BIGINT) AS requests,
           CAST(count(*) FILTER (WHERE timezone('UTC', created_date) = date_trunc('day', timezone('UTC', created_date))) AS BIGINT) AS midnight_rows
    FROM clean WHERE agency_code IS NOT NULL GROUP BY 1, 2
)
SELECT agency_code, hour, requests, requests / sum(requests) OVER (PARTITION BY agency_code) AS share, midnight_rows
FROM h

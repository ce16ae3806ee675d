-- uses: clean
SELECT agency_code, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT unique_key) AS BIGINT) AS distinct_keys,
    min(created_date) AS first_created, max(created_date) AS last_created,
    CAST(count(DISTINCT CAST(timezone('UTC', created_date) AS DATE)) AS BIGINT) AS active_days,
    CAST(max(CAST(timezone('UTC', created_date) AS DATE)) - min(CAST(timezone('UTC', created_date) AS DATE)) + 1 AS BIGINT) AS span_days
FROM clean WHERE agency_code IS NOT NULL GROUP BY agency_code

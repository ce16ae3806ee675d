WITH w AS (
    SELECT CAST(timezone('UTC', created_date) AS DATE) - CAST(dayofweek(CAST(timezone('UTC', created_date) AS DATE)) AS INTEGER) AS week_start,
           open_data_channel_type, CAST(count(*) AS BIGINT) AS requests
    FROM service_requests GROUP BY 1, 2
)
SELECT week_start, open_data_channel_type, requests,
       CAST(sum(requests) OVER (PARTITION BY week_start) AS BIGINT) AS week_requests,
       requests / sum(requests) OVER (PARTITION BY week_start) AS share
FROM w

complaint_monthly AS (
    WITH m AS (
        SELECT agency_code, complaint_type_normalized,
               date_trunc('month', CAST(timezone('UTC', created_date) AS DATE))::DATE AS month_date,
               CAST(count(*) AS BIGINT) AS requests
        FROM clean WHERE agency_code IS NOT NULL AND complaint_type_normalized IS NOT NULL GROUP BY 1, 2, 3
    )
    SELECT agency_code, complaint_type_normalized, month_date, requests,
           CAST(sum(requests) OVER (PARTITION BY agency_code, month_date) AS BIGINT) AS agency_requests,
           requests / sum(requests) OVER (PARTITION BY agency_code, month_date) AS share
    FROM m
)

-- uses: clean
SELECT agency_code, CAST(timezone('UTC', created_date) AS DATE) AS asof_date, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT complaint_type_normalized) AS BIGINT) AS complaint_types
FROM clean WHERE agency_code IS NOT NULL GROUP BY 1, 2

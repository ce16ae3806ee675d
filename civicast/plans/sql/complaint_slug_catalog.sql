-- uses: clean
SELECT agency_code, complaint_type_normalized, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT complaint_type) AS BIGINT) AS raw_variants, max(complaint_type) AS representative_type,
    min(CAST(timezone('UTC', created_date) AS DATE)) AS first_date,
    max(CAST(timezone('UTC', created_date) AS DATE)) AS last_date
FROM clean WHERE agency_code IS NOT NULL GROUP BY agency_code, complaint_type_normalized

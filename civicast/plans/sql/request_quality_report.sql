WITH base AS (SELECT * FROM service_requests),
distinct_rows AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM base)),
keys AS (SELECT count(*) AS n FROM (SELECT unique_key FROM base WHERE unique_key IS NOT NULL
                                    GROUP BY unique_key HAVING count(*) >= 2))
SELECT CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE unique_key IS NULL) AS BIGINT) AS null_unique_key,
    CAST(count(*) FILTER (WHERE agency IS NULL) AS BIGINT) AS null_agency,
    CAST(count(*) FILTER (WHERE complaint_type IS NULL) AS BIGINT) AS null_complaint_type,
    CAST(count(*) FILTER (WHERE closed_date IS NULL) AS BIGINT) AS null_closed_date,
    CAST(count(*) FILTER (WHERE complaint_type IS NOT NULL AND trim(complaint_type) = '') AS BIGINT) AS blank_complaint_type,
    CAST(count(*) FILTER (WHERE closed_date < created_date) AS BIGINT) AS closed_before_created,
    CAST(count(*) FILTER (WHERE closed_date < TIMESTAMPTZ '1901-01-01 00:00:00+00') AS BIGINT) AS closed_before_1901,
    CAST(count(*) - (SELECT n FROM distinct_rows) AS BIGINT) AS repeated_rows,
    CAST((SELECT n FROM keys) AS BIGINT) AS repeated_keys,
    CAST(count(*) FILTER (WHERE (status = 'Closed' AND closed_date IS NULL)
                             OR (closed_date IS NOT NULL AND status IS DISTINCT FROM 'Closed')) AS BIGINT) AS status_mismatch
FROM base

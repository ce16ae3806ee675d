SELECT CAST(count(*) FILTER (WHERE unique_key IS NULL) AS BIGINT) AS failing_rows,
       count(*) FILTER (WHERE unique_key IS NULL) = 0 AS passed
FROM service_requests

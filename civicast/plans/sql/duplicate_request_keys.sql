WITH k AS (
    SELECT unique_key, CAST(count(*) AS BIGINT) AS rows, min(created_date) AS first_created,
           max(created_date) AS last_created, CAST(count(closed_date) AS BIGINT) AS closed_rows
    FROM service_requests WHERE unique_key IS NOT NULL GROUP BY unique_key HAVING count(*) >= 2
),
d AS (SELECT unique_key, CAST(count(*) AS BIGINT) AS distinct_rows
      FROM (SELECT DISTINCT * FROM service_requests WHERE unique_key IS NOT NULL) GROUP BY unique_key)
SELECT k.unique_key, k.rows, d.distinct_rows, d.distinct_rows = 1 AS exact_copies, k.first_created, k.last_created,
       k.closed_rows
FROM k JOIN d USING (unique_key)

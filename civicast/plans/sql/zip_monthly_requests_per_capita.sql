-- uses: us_holidays, calendar, zip5
WITH months AS (
    SELECT CAST(unnest(generate_series(
        (SELECT min(date_trunc('month', asof_date)) FROM calendar),
        (SELECT max(date_trunc('month', asof_date)) FROM calendar), INTERVAL 1 MONTH)) AS DATE) AS month_date
),
counts AS (
    SELECT incident_zip5 AS zipcode, date_trunc('month', CAST(timezone('UTC', created_date) AS DATE))::DATE AS month_date,
           count(*) AS requests
    FROM zip5 GROUP BY 1, 2
)
SELECT z.zipcode, m.month_date, CAST(coalesce(n.requests, 0) AS BIGINT) AS requests, z.population,
       CASE WHEN z.population > 0 THEN coalesce(n.requests, 0) * 1000.0 / z.population END AS requests_per_1000
FROM zip_census z CROSS JOIN months m
LEFT JOIN counts n ON n.zipcode = z.zipcode AND n.month_date = m.month_date

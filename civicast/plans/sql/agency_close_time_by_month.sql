-- uses: clean
SELECT agency_code, date_trunc('month', CAST(timezone('UTC', created_date) AS DATE))::DATE AS month_date,
    CAST(count(*) AS BIGINT) AS closed_rows, avg(hours_to_close) AS mean_hours,
    CAST(quantile_disc(hours_to_close, 0.5) AS BIGINT) AS median_hours,
    CAST(quantile_disc(hours_to_close, 0.9) AS BIGINT) AS p90_hours,
    CAST(count(*) FILTER (WHERE hours_to_close < 0) AS BIGINT) AS negative_rows
FROM clean WHERE agency_code IS NOT NULL AND hours_to_close IS NOT NULL GROUP BY 1, 2

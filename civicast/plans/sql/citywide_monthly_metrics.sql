-- uses: clean, us_holidays, calendar, agency_daily
WITH months AS (
    SELECT date_trunc('month', asof_date)::DATE AS asof_month_date,
           CAST(count(DISTINCT agency_code) AS BIGINT) AS agency_count,
           CAST(count(DISTINCT holiday_name) AS BIGINT) AS holiday_count,
           CAST(count(DISTINCT asof_date) AS BIGINT) AS request_days, CAST(sum(requests) AS BIGINT) AS requests
    FROM agency_daily GROUP BY 1
)
SELECT asof_month_date, CAST(month(asof_month_date) AS BIGINT) AS asof_month, CAST(year(asof_month_date) AS BIGINT) AS asof_year,
    agency_count, holiday_count, request_days, requests,
    CAST(sum(requests) OVER (w ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS BIGINT) AS requests_next_1month,
    CAST(sum(requests) OVER (w ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS BIGINT) AS requests_next_12month,
    CAST(sum(requests) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_3month,
    CAST(sum(requests) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_6month,
    CAST(sum(requests) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_12month,
    avg(requests) OVER (w ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) AS avg_requests_prev_3month,
    avg(requests) OVER (w ROWS BETWEEN 11 PRECEDING AND 6 PRECEDING) AS avg_requests_prev_6month,
    avg(requests) OVER (w ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING) AS avg_requests_prev_12month
FROM months
WINDOW w AS (ORDER BY asof_month_date)

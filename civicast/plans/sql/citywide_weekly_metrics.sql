-- uses: clean, us_holidays, calendar, agency_daily
WITH weeks AS (
    SELECT asof_date - CAST(dayofweek(asof_date) AS INTEGER) AS asof_week,
           CAST(count(DISTINCT agency_code) AS BIGINT) AS agency_count, max(holiday_name) AS holiday_name,
           CAST(count(DISTINCT asof_date) AS BIGINT) AS request_days, CAST(sum(requests) AS BIGINT) AS requests
    FROM agency_daily GROUP BY 1
)
SELECT asof_week, agency_count, holiday_name, request_days, requests,
    CAST(sum(requests) OVER (w ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS BIGINT) AS requests_next_1week,
    CAST(sum(requests) OVER (w ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS BIGINT) AS requests_next_12week,
    CAST(sum(requests) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_3week,
    CAST(sum(requests) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_6week,
    CAST(sum(requests) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_12week,
    avg(requests) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_requests_last_3week,
    avg(requests) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS avg_requests_last_6week,
    avg(requests) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS avg_requests_last_12week,
    avg(requests) OVER (w ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) AS avg_requests_prev_3week,
    avg(requests) OVER (w ROWS BETWEEN 11 PRECEDING AND 6 PRECEDING) AS avg_requests_prev_6week,
    avg(requests) OVER (w ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING) AS avg_requests_prev_12week
FROM weeks
WINDOW w AS (ORDER BY asof_week)

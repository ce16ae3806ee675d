-- uses: clean, us_holidays, calendar, agency_daily
WITH amm AS (
WITH rows AS (
    SELECT date_trunc('month', asof_date)::DATE AS asof_month, agency_code,
           max(holiday_name) AS holiday_name, CAST(count(DISTINCT asof_date) AS BIGINT) AS request_days,
           CAST(sum(requests) AS BIGINT) AS requests
    FROM agency_daily GROUP BY 1, 2
),
totals AS (
    SELECT date_trunc('month', asof_date)::DATE AS asof_month, CAST(sum(requests) AS BIGINT) AS city_requests,
           count(DISTINCT asof_date) AS city_days
    FROM agency_daily GROUP BY 1
),
framed AS (
    SELECT r.asof_month, r.agency_code, r.holiday_name, r.request_days, r.requests, t.city_requests,
        r.request_days / nullif(t.city_days, 0) AS pct_city_request_days,
        r.requests / nullif(t.city_requests, 0) AS pct_city_requests,
        CAST(sum(requests) OVER (w ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS BIGINT) AS requests_next_1month,
        CAST(sum(requests) OVER (w ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS BIGINT) AS requests_next_12month,
        CAST(sum(requests) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_3month,
        CAST(sum(requests) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_6month,
        CAST(sum(requests) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_12month,
        avg(requests) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_requests_last_3month,
        avg(requests) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS avg_requests_last_6month,
        avg(requests) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS avg_requests_last_12month,
        CAST(sum(requests) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS BIGINT) AS requests_prev_1month,
        CAST(sum(requests) OVER (w ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) AS BIGINT) AS requests_prev_3month,
        CAST(sum(requests) OVER (w ROWS BETWEEN 11 PRECEDING AND 6 PRECEDING) AS BIGINT) AS requests_prev_6month,
        CAST(sum(requests) OVER (w ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING) AS BIGINT) AS requests_prev_12month
    FROM rows r JOIN totals t USING (asof_month)
    WINDOW w AS (PARTITION BY r.agency_code ORDER BY r.asof_month)
)
SELECT asof_month, agency_code, holiday_name, request_days, requests, city_requests, pct_city_request_days,
    pct_city_requests, requests_next_1month, requests_next_12month, requests_last_3month, requests_last_6month, requests_last_12month, avg_requests_last_3month, avg_requests_last_6month, avg_requests_last_12month, requests_prev_1month, requests_prev_3month, requests_prev_6month, requests_prev_12month,
    requests / nullif(requests_prev_1month, 0) - 1 AS requests_pop_1month,
    requests_last_3month / nullif(requests_prev_3month, 0) - 1 AS requests_pop_3month,
    requests_last_6month / nullif(requests_prev_6month, 0) - 1 AS requests_pop_6month,
    requests_last_12month / nullif(requests_prev_12month, 0) - 1 AS requests_pop_12month
FROM framed
)
SELECT a.asof_month, a.agency_code, a.requests, p.requests AS requests_year_before,
    a.requests / nullif(p.requests, 0) - 1 AS yoy_change
FROM amm a LEFT JOIN amm p ON p.agency_code = a.agency_code AND p.asof_month = a.asof_month - INTERVAL 12 MONTH

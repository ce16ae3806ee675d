-- uses: clean, us_holidays, calendar, agency_daily
WITH rows AS (
    SELECT asof_date - CAST(dayofweek(asof_date) AS INTEGER) AS asof_week, agency_code,
           max(holiday_name) AS holiday_name, CAST(count(DISTINCT asof_date) AS BIGINT) AS request_days,
           CAST(sum(requests) AS BIGINT) AS requests
    FROM agency_daily GROUP BY 1, 2
),
totals AS (SELECT asof_week, CAST(sum(requests) AS BIGINT) AS city_requests FROM rows GROUP BY 1)
SELECT r.asof_week, r.agency_code, r.holiday_name, r.request_days, r.requests, t.city_requests,
    r.requests / nullif(t.city_requests, 0) AS pct_city_requests,
    CAST(sum(requests) OVER (w ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS BIGINT) AS requests_next_1week,
    CAST(sum(requests) OVER (w ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) AS BIGINT) AS requests_next_4week,
    CAST(sum(requests) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_4week,
    CAST(sum(requests) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_12week,
    CAST(sum(requests) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_28week,
    CAST(sum(requests) OVER (w ROWS BETWEEN 51 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_52week,
    avg(requests) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS avg_requests_last_4week,
    avg(requests) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS avg_requests_last_12week,
    avg(requests) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS avg_requests_last_28week,
    avg(requests) OVER (w ROWS BETWEEN 51 PRECEDING AND CURRENT ROW) AS avg_requests_last_52week,
    avg(requests) OVER (w ROWS BETWEEN 6 PRECEDING AND 3 PRECEDING) AS avg_requests_prev_3day,
    avg(requests) OVER (w ROWS BETWEEN 14 PRECEDING AND 7 PRECEDING) AS avg_requests_prev_7day,
    avg(requests) OVER (w ROWS BETWEEN 28 PRECEDING AND 14 PRECEDING) AS avg_requests_prev_14day,
    avg(requests) OVER (w ROWS BETWEEN 56 PRECEDING AND 28 PRECEDING) AS avg_requests_prev_28day,
    avg(requests) OVER (w ROWS BETWEEN 180 PRECEDING AND 90 PRECEDING) AS avg_requests_prev_90day,
    avg(requests) OVER (w ROWS BETWEEN 360 PRECEDING AND 180 PRECEDING) AS avg_requests_prev_180day,
    avg(requests) OVER (w ROWS BETWEEN 730 PRECEDING AND 365 PRECEDING) AS avg_requests_prev_365day
FROM rows r JOIN totals t USING (asof_week)
WINDOW w AS (PARTITION BY r.agency_code ORDER BY r.asof_week)

-- uses: clean, us_holidays, calendar, complaint_daily
WITH rows AS (
    SELECT asof_date - CAST(dayofweek(asof_date) AS INTEGER) AS asof_week, agency_code, complaint_type_normalized,
           max(holiday_name) AS holiday_name, CAST(count(DISTINCT asof_date) AS BIGINT) AS request_days,
           CAST(sum(requests) AS BIGINT) AS requests
    FROM complaint_daily GROUP BY 1, 2, 3
),
totals AS (SELECT agency_code, asof_week, CAST(sum(requests) AS BIGINT) AS agency_week_requests FROM rows GROUP BY 1, 2)
SELECT r.asof_week, r.agency_code, r.complaint_type_normalized, r.holiday_name, r.request_days, r.requests,
    t.agency_week_requests, r.requests / nullif(t.agency_week_requests, 0) AS share_of_agency_week,
    CAST(sum(r.requests) OVER (w ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS BIGINT) AS requests_next_1week,
    CAST(sum(r.requests) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_4week,
    avg(r.requests) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS avg_requests_last_4week
FROM rows r JOIN totals t ON r.agency_code = t.agency_code AND r.asof_week = t.asof_week
WINDOW w AS (PARTITION BY r.agency_code, r.complaint_type_normalized ORDER BY r.asof_week)

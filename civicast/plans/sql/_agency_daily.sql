agency_daily AS (
    WITH counts AS (
        SELECT agency_code, CAST(timezone('UTC', created_date) AS DATE) AS asof_date, count(*) AS requests, count(DISTINCT complaint_type_normalized) AS complaint_types
        FROM clean GROUP BY ALL
    ),
    panel AS (
        SELECT g.*, coalesce(n.requests, 0) AS requests, coalesce(n.complaint_types, 0) AS complaint_types
        FROM (SELECT k.*, c.* FROM (SELECT DISTINCT agency_code FROM clean WHERE agency_code IS NOT NULL) k CROSS JOIN calendar c) g LEFT JOIN counts n ON n.agency_code = g.agency_code AND n.asof_date = g.asof_date
    ),
    windows AS (
        SELECT agency_code, asof_date, holiday_name, preholiday_days, postholiday_days, is_holiday, asof_dayofweek, asof_day, asof_month, asof_year, days_since_holiday, has_days_since_holiday, month_number, day_number, sin_month_number, cos_month_number, sin_day_number, cos_day_number, requests, complaint_types,
            CAST(sum(requests) OVER (w ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS BIGINT) AS requests_next_1day,
            CAST(sum(requests) OVER (w ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS BIGINT) AS requests_next_7day,
            CAST(sum(requests) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_3day,
            CAST(sum(requests) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_7day,
            CAST(sum(requests) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_14day,
            CAST(sum(requests) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_28day,
            CAST(sum(requests) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_90day,
            CAST(sum(requests) OVER (w ROWS BETWEEN 179 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_180day,
            CAST(sum(requests) OVER (w ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) AS BIGINT) AS requests_last_365day,
            avg(requests) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_requests_last_3day,
            avg(requests) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_requests_last_7day,
            avg(requests) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_requests_last_14day,
            avg(requests) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS avg_requests_last_28day,
            avg(requests) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS avg_requests_last_90day,
            avg(requests) OVER (w ROWS BETWEEN 179 PRECEDING AND CURRENT ROW) AS avg_requests_last_180day,
            avg(requests) OVER (w ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) AS avg_requests_last_365day,
            avg(requests) OVER (w ROWS BETWEEN 6 PRECEDING AND 3 PRECEDING) AS avg_requests_prev_3day,
            avg(requests) OVER (w ROWS BETWEEN 14 PRECEDING AND 7 PRECEDING) AS avg_requests_prev_7day,
            avg(requests) OVER (w ROWS BETWEEN 28 PRECEDING AND 14 PRECEDING) AS avg_requests_prev_14day,
            avg(requests) OVER (w ROWS BETWEEN 56 PRECEDING AND 28 PRECEDING) AS avg_requests_prev_28day,
            avg(requests) OVER (w ROWS BETWEEN 180 PRECEDING AND 90 PRECEDING) AS avg_requests_prev_90day,
            avg(requests) OVER (w ROWS BETWEEN 360 PRECEDING AND 180 PRECEDING) AS avg_requests_prev_180day,
            avg(requests) OVER (w ROWS BETWEEN 730 PRECEDING AND 365 PRECEDING) AS avg_requests_prev_365day,
            avg(requests) OVER (wd ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_requests_last_7day_dow,
            avg(requests) OVER (wd ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_requests_last_14day_dow,
            avg(requests) OVER (wd ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS avg_requests_last_28day_dow,
            avg(requests) OVER (wd ROWS BETWEEN 14 PRECEDING AND 7 PRECEDING) AS avg_requests_prev_7day_dow,
            avg(requests) OVER (wd ROWS BETWEEN 28 PRECEDING AND 14 PRECEDING) AS avg_requests_prev_14day_dow,
            avg(requests) OVER (wd ROWS BETWEEN 56 PRECEDING AND 28 PRECEDING) AS avg_requests_prev_28day_dow,
            stddev_samp(requests) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS stddev_requests_last_3day,
            stddev_samp(requests) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS stddev_requests_last_7day,
            stddev_samp(requests) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS stddev_requests_last_14day,
            stddev_samp(requests) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS stddev_requests_last_28day,
            stddev_samp(requests) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS stddev_requests_last_90day,
            stddev_samp(requests) OVER (w ROWS BETWEEN 179 PRECEDING AND CURRENT ROW) AS stddev_requests_last_180day,
            stddev_samp(requests) OVER (w ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) AS stddev_requests_last_365day,
            CAST(sum(CASE WHEN requests > 0 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS request_days_last_3day,
            CAST(sum(CASE WHEN requests > 0 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS request_days_last_7day,
            CAST(sum(CASE WHEN requests > 0 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS BIGINT) AS request_days_last_14day,
            CAST(sum(CASE WHEN requests > 0 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS BIGINT) AS request_days_last_28day,
            CAST(sum(CASE WHEN requests > 0 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS BIGINT) AS request_days_last_90day,
            CAST(sum(CASE WHEN requests > 0 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN 179 PRECEDING AND CURRENT ROW) AS BIGINT) AS request_days_last_180day,
            CAST(sum(CASE WHEN requests > 0 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) AS BIGINT) AS request_days_last_365day
        FROM panel
        WINDOW w AS (PARTITION BY agency_code ORDER BY asof_date), wd AS (PARTITION BY agency_code, asof_dayofweek ORDER BY asof_date)
    )
    SELECT agency_code, asof_date, holiday_name, preholiday_days, postholiday_days, is_holiday, asof_dayofweek, asof_day, asof_month, asof_year, days_since_holiday, has_days_since_holiday, month_number, day_number, sin_month_number, cos_month_number, sin_day_number, cos_day_number, requests, complaint_types,
        requests_next_1day, requests_next_7day, requests_last_3day, requests_last_7day, requests_last_14day, requests_last_28day, requests_last_90day, requests_last_180day, requests_last_365day, avg_requests_last_3day, avg_requests_last_7day, avg_requests_last_14day, avg_requests_last_28day, avg_requests_last_90day, avg_requests_last_180day, avg_requests_last_365day, avg_requests_prev_3day, avg_requests_prev_7day, avg_requests_prev_14day, avg_requests_prev_28day, avg_requests_prev_90day, avg_requests_prev_180day, avg_requests_prev_365day, avg_requests_last_7day_dow, avg_requests_last_14day_dow, avg_requests_last_28day_dow, avg_requests_prev_7day_dow, avg_requests_prev_14day_dow, avg_requests_prev_28day_dow, stddev_requests_last_3day, stddev_requests_last_7day, stddev_requests_last_14day, stddev_requests_last_28day, stddev_requests_last_90day, stddev_requests_last_180day, stddev_requests_last_365day, request_days_last_3day, request_days_last_7day, request_days_last_14day, request_days_last_28day, request_days_last_90day, request_days_last_180day, request_days_last_365day,
        stddev_requests_last_3day / nullif(avg_requests_last_3day, 0) AS cv_requests_last_3day,
        stddev_requests_last_7day / nullif(avg_requests_last_7day, 0) AS cv_requests_last_7day,
        stddev_requests_last_14day / nullif(avg_requests_last_14day, 0) AS cv_requests_last_14day,
        stddev_requests_last_28day / nullif(avg_requests_last_28day, 0) AS cv_requests_last_28day,
        stddev_requests_last_90day / nullif(avg_requests_last_90day, 0) AS cv_requests_last_90day,
        stddev_requests_last_180day / nullif(avg_requests_last_180day, 0) AS cv_requests_last_180day,
        stddev_requests_last_365day / nullif(avg_requests_last_365day, 0) AS cv_requests_last_365day,
        avg_requests_last_3day / nullif(avg_requests_prev_3day, 0) - 1 AS requests_pop_3day,
        avg_requests_last_7day / nullif(avg_requests_prev_7day, 0) - 1 AS requests_pop_7day,
        avg_requests_last_14day / nullif(avg_requests_prev_14day, 0) - 1 AS requests_pop_14day,
        avg_requests_last_28day / nullif(avg_requests_prev_28day, 0) - 1 AS requests_pop_28day,
        avg_requests_last_90day / nullif(avg_requests_prev_90day, 0) - 1 AS requests_pop_90day,
        avg_requests_last_180day / nullif(avg_requests_prev_180day, 0) - 1 AS requests_pop_180day,
        avg_requests_last_365day / nullif(avg_requests_prev_365day, 0) - 1 AS requests_pop_365day,
        avg_requests_last_7day_dow / nullif(avg_requests_prev_7day_dow, 0) - 1 AS requests_pop_7day_dow,
        avg_requests_last_14day_dow / nullif(avg_requests_prev_14day_dow, 0) - 1 AS requests_pop_14day_dow,
        avg_requests_last_28day_dow / nullif(avg_requests_prev_28day_dow, 0) - 1 AS requests_pop_28day_dow,
        requests_next_1day IS NOT NULL AS has_requests_next_1day,
        requests_next_7day IS NOT NULL AS has_requests_next_7day
    FROM windows
)

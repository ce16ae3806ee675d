-- uses: clean, us_holidays, calendar, citywide_daily
SELECT asof_date, holiday_name, is_holiday, postholiday_days, preholiday_days, days_since_holiday, has_days_since_holiday, month_number, day_number, sin_month_number, cos_month_number, sin_day_number, cos_day_number, requests, complaint_types, has_requests_next_1day, has_requests_next_7day,
    coalesce(requests_next_1day, 0) AS requests_next_1day,
    coalesce(requests_next_7day, 0) AS requests_next_7day,
    coalesce(avg_requests_last_3day, 0) AS avg_requests_last_3day,
    coalesce(avg_requests_last_7day, 0) AS avg_requests_last_7day,
    coalesce(avg_requests_last_14day, 0) AS avg_requests_last_14day,
    coalesce(avg_requests_last_28day, 0) AS avg_requests_last_28day,
    coalesce(avg_requests_last_90day, 0) AS avg_requests_last_90day,
    coalesce(avg_requests_last_180day, 0) AS avg_requests_last_180day,
    coalesce(avg_requests_last_365day, 0) AS avg_requests_last_365day,
    coalesce(stddev_requests_last_3day, 0) AS stddev_requests_last_3day,
    coalesce(stddev_requests_last_7day, 0) AS stddev_requests_last_7day,
    coalesce(stddev_requests_last_14day, 0) AS stddev_requests_last_14day,
    coalesce(stddev_requests_last_28day, 0) AS stddev_requests_last_28day,
    coalesce(stddev_requests_last_90day, 0) AS stddev_requests_last_90day,
    coalesce(stddev_requests_last_180day, 0) AS stddev_requests_last_180day,
    coalesce(stddev_requests_last_365day, 0) AS stddev_requests_last_365day,
    coalesce(request_days_last_3day, 0) AS request_days_last_3day,
    coalesce(request_days_last_7day, 0) AS request_days_last_7day,
    coalesce(request_days_last_14day, 0) AS request_days_last_14day,
    coalesce(request_days_last_28day, 0) AS request_days_last_28day,
    coalesce(request_days_last_90day, 0) AS request_days_last_90day,
    coalesce(request_days_last_180day, 0) AS request_days_last_180day,
    coalesce(request_days_last_365day, 0) AS request_days_last_365day,
    coalesce(cv_requests_last_3day, 0) AS cv_requests_last_3day,
    coalesce(cv_requests_last_7day, 0) AS cv_requests_last_7day,
    coalesce(cv_requests_last_14day, 0) AS cv_requests_last_14day,
    coalesce(cv_requests_last_28day, 0) AS cv_requests_last_28day,
    coalesce(cv_requests_last_90day, 0) AS cv_requests_last_90day,
    coalesce(cv_requests_last_180day, 0) AS cv_requests_last_180day,
    coalesce(cv_requests_last_365day, 0) AS cv_requests_last_365day,
    coalesce(requests_pop_3day, 0) AS requests_pop_3day,
    coalesce(requests_pop_7day, 0) AS requests_pop_7day,
    coalesce(requests_pop_14day, 0) AS requests_pop_14day,
    coalesce(requests_pop_28day, 0) AS requests_pop_28day,
    coalesce(requests_pop_90day, 0) AS requests_pop_90day,
    coalesce(requests_pop_180day, 0) AS requests_pop_180day,
    coalesce(requests_pop_365day, 0) AS requests_pop_365day,
    coalesce(avg_requests_last_7day_dow, 0) AS avg_requests_last_7day_dow,
    coalesce(avg_requests_last_14day_dow, 0) AS avg_requests_last_14day_dow,
    coalesce(avg_requests_last_28day_dow, 0) AS avg_requests_last_28day_dow,
    coalesce(requests_pop_7day_dow, 0) AS requests_pop_7day_dow,
    coalesce(requests_pop_14day_dow, 0) AS requests_pop_14day_dow,
    coalesce(requests_pop_28day_dow, 0) AS requests_pop_28day_dow
FROM citywide_daily

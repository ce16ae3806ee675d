forecast_report AS (
    WITH latest AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY agency_code, asof_date
                                         ORDER BY predicted_at DESC, model_run_id DESC) AS rn
            FROM agency_daily_predictions
        ) WHERE rn = 1
    ),
    daily AS (
        SELECT agency_code, asof_date, requests, requests_next_1day,
               avg_requests_last_28day_dow AS baseline_today,
               lead(avg_requests_last_28day_dow) OVER (PARTITION BY agency_code ORDER BY asof_date) AS baseline_tomorrow
        FROM agency_daily
    ),
    joined AS (
        SELECT l.agency_code, l.asof_date, l.predicted_requests_next_1day, l.model_run_id, l.model_name,
               l.model_version, l.model_id, l.model_type, l.predicted_at,
               l.asof_date - CAST(dayofweek(l.asof_date) AS INTEGER) AS week_date,
               date_trunc('month', l.asof_date)::DATE AS month_date,
               d.requests AS requests_today, d.baseline_today,
               lag(l.predicted_requests_next_1day) OVER (PARTITION BY l.agency_code ORDER BY l.asof_date)
                   AS predicted_requests_today,
               l.predicted_requests_next_1day AS predicted_requests_tomorrow,
               d.baseline_tomorrow, d.requests_next_1day AS requests_tomorrow
        FROM latest l JOIN daily d ON l.agency_code = d.agency_code AND l.asof_date = d.asof_date
    )
    SELECT *,
        predicted_requests_today - requests_today AS error_today,
        abs(predicted_requests_today - requests_today) AS abs_error_today,
        (predicted_requests_today - requests_today) / nullif(requests_today, 0) AS pct_error_today,
        abs(predicted_requests_today - requests_today) / nullif(requests_today, 0) AS abs_pct_error_today,
        predicted_requests_tomorrow - requests_tomorrow AS error_tomorrow,
        abs(predicted_requests_tomorrow - requests_tomorrow) AS abs_error_tomorrow,
        (predicted_requests_tomorrow - requests_tomorrow) / nullif(requests_tomorrow, 0) AS pct_error_tomorrow,
        abs(predicted_requests_tomorrow - requests_tomorrow) / nullif(requests_tomorrow, 0) AS abs_pct_error_tomorrow
    FROM joined
)

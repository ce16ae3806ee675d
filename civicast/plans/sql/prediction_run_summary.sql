SELECT model_run_id, max(model_id) AS model_id, min(predicted_at) AS predicted_at_min,
    max(predicted_at) AS predicted_at_max, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT agency_code) AS BIGINT) AS agencies, min(asof_date) AS first_date, max(asof_date) AS last_date,
    CAST(count(*) FILTER (WHERE predicted_requests_next_1day IS NULL) AS BIGINT) AS null_predictions,
    CAST(count(*) FILTER (WHERE predicted_requests_next_1day < 0) AS BIGINT) AS negative_predictions,
    avg(predicted_requests_next_1day) AS mean_prediction
FROM agency_daily_predictions GROUP BY model_run_id

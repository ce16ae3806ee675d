SELECT agency_code, asof_date, predicted_requests_next_1day, model_run_id, model_name, model_version, model_id,
       model_type, predicted_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY agency_code, asof_date
                                 ORDER BY predicted_at DESC, model_run_id DESC) AS rn
    FROM agency_daily_predictions
) WHERE rn = 1

-- uses: clean
WITH newest AS (
    SELECT agency_code, asof_date, model_id, arg_max(predicted_requests_next_1day, (predicted_at, model_run_id)) AS prediction
    FROM (SELECT agency_code, asof_date, model_id, predicted_at, model_run_id,
                 coalesce(predicted_requests_next_1day, 'nan'::DOUBLE) AS predicted_requests_next_1day FROM agency_daily_predictions)
    GROUP BY ALL
), models AS (
    SELECT agency_code, count(DISTINCT model_id) AS models FROM newest GROUP BY agency_code
), actuals AS (
    SELECT agency_code, CAST(created_date AS DATE) AS day, count(*) AS requests FROM clean GROUP BY ALL
), errors AS (
    SELECT n.agency_code, n.asof_date, n.model_id, m.models, n.prediction - coalesce(a.requests, 0) AS error
    FROM newest n JOIN models m USING (agency_code)
    LEFT JOIN actuals a ON a.agency_code = n.agency_code AND a.day = n.asof_date + 1
    WHERE n.asof_date + 1 BETWEEN (SELECT min(day) FROM actuals) AND (SELECT max(day) FROM actuals)
      AND n.agency_code IN (SELECT agency_code FROM actuals) AND isfinite(n.prediction)
), days AS (
    SELECT agency_code, asof_date, min(abs(error)) AS least FROM errors GROUP BY ALL HAVING count(*) = any_value(models)
)
SELECT agency_code, model_id, models, count(*) AS shared_days, avg(abs(error)) AS mean_absolute_error,
       avg(error * error) AS mean_squared_error, avg(error) AS bias, count(*) FILTER (abs(error) = least) AS best_days
FROM errors JOIN days USING (agency_code, asof_date) GROUP BY agency_code, model_id, models

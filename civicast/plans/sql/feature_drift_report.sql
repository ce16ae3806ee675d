-- uses: clean, us_holidays, calendar, agency_daily, agency_features_flat
WITH long AS (
    UNPIVOT (SELECT agency_code, asof_date >= DATE '2021-01-01' AS scored,
                    COLUMNS('^(requests|(avg_requests_last|stddev_requests_last|request_days_last|cv_requests_last)_[0-9]+day|requests_pop_[0-9]+day(_dow)?)$')::DOUBLE
             FROM agency_features_flat WHERE asof_date >= DATE '2019-01-01')
    ON COLUMNS(* EXCLUDE (agency_code, scored)) INTO NAME feature VALUE exact
), per_value AS (
    SELECT agency_code, feature, round(exact, 6) AS value, count(*) FILTER (NOT scored) AS training,
        count(*) FILTER (scored) AS scoring
    FROM long GROUP BY ALL
), gaps AS (
    SELECT agency_code, feature,
        abs(sum(training) OVER upto / sum(training) OVER series - sum(scoring) OVER upto / sum(scoring) OVER series) AS gap
    FROM per_value
    WINDOW series AS (PARTITION BY agency_code, feature), upto AS (PARTITION BY agency_code, feature ORDER BY value)
)
SELECT agency_code, feature, count(*) FILTER (NOT scored) AS training_rows, count(*) FILTER (scored) AS scoring_rows,
    avg(exact) FILTER (NOT scored) AS training_mean, avg(exact) FILTER (scored) AS scoring_mean,
    any_value(ks_statistic) AS ks_statistic
FROM long JOIN (SELECT agency_code, feature, max(gap) AS ks_statistic FROM gaps GROUP BY ALL) USING (agency_code, feature)
GROUP BY agency_code, feature HAVING training_rows > 0 AND scoring_rows > 0

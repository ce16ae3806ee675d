"""Forecast reporting: the newest prediction per agency and day, joined to
actuals and same-weekday baselines, with error measures and summaries."""

from __future__ import annotations

from bisect import insort

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicast.functions.arith import safe_div
from civicast.operators.topk import pick_greatest
from civicast.sources.tables import schema_of

PREDICTION_COLUMNS = [
    "agency_code", "asof_date", "predicted_requests_next_1day", "model_run_id", "model_name",
    "model_version", "model_id", "model_type", "predicted_at",
]


def latest_agency_predictions(predictions: DataFrame) -> DataFrame:
    """Newest prediction per agency and day: greatest predicted_at, ties to the
    greatest run id. The pick is a max over a struct, combined on the map side,
    so an agency-day scored by thousands of runs never lands whole in a task."""
    payload = [c for c in PREDICTION_COLUMNS if c not in ("agency_code", "asof_date")]
    return pick_greatest(predictions, ["agency_code", "asof_date"],
                         [F.col("predicted_at"), F.col("model_run_id")], payload).select(*PREDICTION_COLUMNS)


def with_seasonal_baseline(agency_daily: DataFrame) -> DataFrame:
    """baseline_today = the 28-week same-weekday mean (it includes today's own
    count); baseline_tomorrow = the next panel day's value, NULL on the last."""
    w = Window.partitionBy("agency_code").orderBy("asof_date")
    return (agency_daily.select("agency_code", "asof_date", "requests", "requests_next_1day",
                                F.col("avg_requests_last_28day_dow").alias("baseline_today"))
            .withColumn("baseline_tomorrow", F.lead("baseline_today", 1).over(w)))


def error_columns(predicted: str, actual: str, suffix: str) -> dict:
    """Signed, absolute and relative absolute error (NULL at 0) of a forecast against an actual."""
    err = F.col(predicted).cast("double") - F.col(actual).cast("double")
    return {f"error_{suffix}": err, f"abs_error_{suffix}": F.abs(err),
            f"abs_pct_error_{suffix}": safe_div(F.abs(err), F.col(actual))}


def _error_sql(day: str) -> str:
    """Signed and absolute error of the prediction for a day, and both relative to the actual (NULL at 0)."""
    error = f"(CAST(predicted_requests_{day} AS double) - requests_{day})"
    actual = f"nullif(requests_{day}, 0)"
    return (f"{error} AS error_{day}, abs({error}) AS abs_error_{day}, "
            f"{error} / {actual} AS pct_error_{day}, abs({error}) / {actual} AS abs_pct_error_{day}")


# The newest prediction per agency and day is the greatest struct, combined on the map side.
FORECAST_REPORT = f"""
WITH latest AS (
    SELECT agency_code, asof_date, best.* FROM (
        SELECT agency_code, asof_date, max(struct(predicted_at, model_run_id, predicted_requests_next_1day, model_name,
                                                  model_version, model_id, model_type)) AS best
        FROM {{predictions}} GROUP BY agency_code, asof_date)),
daily AS (
    SELECT agency_code, asof_date, requests, requests_next_1day, avg_requests_last_28day_dow AS baseline_today,
           lead(avg_requests_last_28day_dow) OVER (PARTITION BY agency_code ORDER BY asof_date) AS baseline_tomorrow
    FROM {{daily}}),
joined AS (
    SELECT {", ".join(PREDICTION_COLUMNS)},
           date_sub(asof_date, dayofweek(asof_date) - 1) AS week_date, trunc(asof_date, 'month') AS month_date,
           requests AS requests_today, baseline_today,
           lag(predicted_requests_next_1day) OVER (PARTITION BY agency_code ORDER BY asof_date) AS predicted_requests_today,
           predicted_requests_next_1day AS predicted_requests_tomorrow, baseline_tomorrow,
           requests_next_1day AS requests_tomorrow
    FROM latest JOIN daily USING (agency_code, asof_date))
SELECT *, {_error_sql("today")}, {_error_sql("tomorrow")} FROM joined"""


def agency_daily_forecast_report(predictions: DataFrame, agency_daily: DataFrame) -> DataFrame:
    """Latest prediction per agency and day joined to that day's actuals.

    The prediction for tomorrow is this row's; the prediction for today is
    the previous joined row's, whatever the gap (NULL on the first)."""
    return predictions.sparkSession.sql(FORECAST_REPORT, predictions=predictions, daily=agency_daily)


def seasonal_baseline_forecast_errors(agency_daily: DataFrame, start: str = "2021-01-01") -> DataFrame:
    """Errors of the same-weekday baseline as a forecaster, from `start` on.

    The lead is taken over the whole panel before the date filter, so the
    filter cannot cut it short."""
    daily = with_seasonal_baseline(agency_daily).where(F.col("asof_date") >= F.lit(start).cast("date"))
    out = daily.withColumns({"requests_today": F.col("requests"), "requests_tomorrow": F.col("requests_next_1day")})
    out = out.withColumns(error_columns("baseline_today", "requests_today", "today"))
    out = out.withColumns(error_columns("baseline_tomorrow", "requests_tomorrow", "tomorrow"))
    return out.select("agency_code", "asof_date", "requests_today", "requests_tomorrow", "baseline_today",
                      "baseline_tomorrow", "error_today", "abs_error_today", "abs_pct_error_today",
                      "error_tomorrow", "abs_error_tomorrow", "abs_pct_error_tomorrow")


def forecast_error_summary(report: DataFrame, period: str) -> DataFrame:
    """Accuracy of next-day forecasts per agency and period (`week_date` or
    `month_date`), with the seasonal baseline's error beside it."""
    scored = F.col("error_tomorrow").isNotNull()
    base_err = F.abs(F.col("baseline_tomorrow") - F.col("requests_tomorrow"))
    return (report.groupBy("agency_code", period).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.col("error_tomorrow")).alias("scored_days"),
        F.avg(F.when(scored, F.col("abs_error_tomorrow"))).alias("mae_tomorrow"),
        F.avg(F.when(scored, F.col("error_tomorrow"))).alias("bias_tomorrow"),
        F.avg("abs_pct_error_tomorrow").alias("mape_tomorrow"),
        F.avg(base_err).alias("baseline_mae_tomorrow"),
    ))


def compare_models(predictions: DataFrame, counts: DataFrame) -> DataFrame:
    """Accuracy of every model per agency, on the days that all models of the agency forecast.

    The newest prediction per agency, day and model counts. `counts` are the
    stored daily request counts; days outside their range have no actual."""
    key = ["agency_code", "asof_date"]
    newest = predictions.groupBy(*key, "model_id").agg(
        F.max(F.struct("predicted_at", "model_run_id", "predicted_requests_next_1day")).alias("newest"))
    models = newest.groupBy("agency_code").agg(F.count_distinct("model_id").alias("models"))
    lo, hi = (counts.select(bound("asof_date")).scalar() for bound in (F.min, F.max))
    series = counts.where("agency_code IS NOT NULL").groupBy("agency_code", F.date_sub("asof_date", 1).alias("asof_date")).agg(
        F.sum("requests").alias("actual"))
    scored = (newest.where(F.date_add("asof_date", 1).between(lo, hi))
              .join(series.select("agency_code").distinct(), "agency_code", "left_semi").join(series, key, "left")
              .join(models, "agency_code")
              .withColumn("error", F.col("newest.predicted_requests_next_1day") - F.coalesce("actual", F.lit(0)))
              .where(F.col("error").isNotNull() & ~F.isnan("error") & (F.abs("error") < float("inf"))))
    # Rows of one agency and day: as many as there are models.
    day = Window.partitionBy(*key)
    shared = (scored.withColumns({"scored": F.count(F.lit(1)).over(day), "least": F.min(F.abs("error")).over(day)})
              .where("scored = models"))
    return shared.groupBy("agency_code", "model_id", "models").agg(
        F.count(F.lit(1)).alias("shared_days"), F.avg(F.abs("error")).alias("mean_absolute_error"),
        F.avg(F.col("error") ** 2).alias("mean_squared_error"), F.avg("error").alias("bias"),
        F.count_if(F.abs("error") == F.col("least")).alias("best_days"))


def prediction_run_summary(predictions: DataFrame) -> DataFrame:
    """Coverage, timing and prediction range of each scoring run."""
    p = F.col("predicted_requests_next_1day")
    return predictions.groupBy("model_run_id").agg(
        F.max("model_id").alias("model_id"),
        F.min("predicted_at").alias("predicted_at_min"),
        F.max("predicted_at").alias("predicted_at_max"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("agency_code").alias("agencies"),
        F.min("asof_date").alias("first_date"),
        F.max("asof_date").alias("last_date"),
        F.count_if(p.isNull()).alias("null_predictions"),
        F.count_if(p < 0).alias("negative_predictions"),
        F.avg(p).alias("mean_prediction"),
    )


def forecast_intervals(report: DataFrame) -> DataFrame:
    """A 90% range around each next-day forecast, from the agency's earlier errors.

    The radius is the smallest earlier absolute error that at least 90% of them
    do not exceed. One task goes through the days of an agency and keeps its
    errors sorted."""
    def ranked(days: pa.Table) -> pa.Table:
        days, seen, past, radius = days.sort_by("asof_date"), [], [], []
        for error in days["abs_error_tomorrow"].to_pylist():
            past.append(len(seen))
            radius.append(seen[(9 * len(seen) + 9) // 10 - 1] if seen else None)
            if error is not None:
                insort(seen, error)
        return days.append_column("past_errors", pa.array(past, pa.int64())).append_column("radius", pa.array(radius, pa.float64()))

    errors = report.select("agency_code", "asof_date", "predicted_requests_tomorrow", "requests_tomorrow", "abs_error_tomorrow")
    ranked = errors.groupBy("agency_code").applyInArrow(
        ranked, StructType([*errors.schema.fields, *schema_of("past_errors bigint, radius double").fields]))
    forecast, radius = F.col("predicted_requests_tomorrow"), F.col("radius")
    return ranked.select("agency_code", "asof_date", "predicted_requests_tomorrow", "requests_tomorrow", "past_errors",
                         "radius", (forecast - radius).alias("lower_bound"), (forecast + radius).alias("upper_bound"),
                         (F.col("abs_error_tomorrow") <= radius).alias("covered"))


def backtest_errors(features: DataFrame, predictions: DataFrame) -> DataFrame:
    """Errors of next-day predictions per calendar year.

    Beside them stand the error of repeating the count of the same weekday a
    week earlier, and that of the mean label of the two years before."""
    label = F.col("requests_next_1day")
    days = Window.partitionBy("agency_code").orderBy("asof_date")
    labelled = (features.select("agency_code", "asof_date", label.cast("double").alias("label"), "has_requests_next_1day",
                                F.lag("requests", 6).over(days).alias("week_before"))
                .where("has_requests_next_1day").withColumn("year", F.year("asof_date").cast("long")))
    training = (labelled.select(F.explode(F.array(F.col("year") + 1, F.col("year") + 2)).alias("test_year"), "label")
                .groupBy("test_year").agg(F.count("label").alias("training_rows"), F.avg("label").alias("constant")))
    scored = (labelled.join(predictions.select("agency_code", "asof_date", "predicted_requests_next_1day"),
                            ["agency_code", "asof_date"])
              .withColumnRenamed("year", "test_year").join(F.broadcast(training), "test_year"))
    error = F.col("predicted_requests_next_1day") - F.col("label")
    off_mean = F.col("constant") - F.col("label")
    return scored.groupBy("test_year").agg(
        F.max("training_rows").alias("training_rows"),
        F.count("label").alias("validation_rows"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error * error).alias("mean_squared_error"),
        F.avg(F.abs(F.col("week_before") - F.col("label"))).alias("naive_mean_absolute_error"),
        F.avg(off_mean * off_mean).alias("constant_mean_squared_error"))


# Requests that stand for "no effect" when a weekday's or a holiday's factor is estimated.
PRIOR_REQUESTS = 20


def forecast_next_days(agency_daily: DataFrame, holidays: DataFrame, days: int = 28) -> DataFrame:
    """Daily requests of each agency on the `days` days after the last one.

    The agency's mean over the last eight weeks, times the weekday's factor over
    the last year, times the factor that the day's holiday had in earlier years.
    Factors of small counts stay close to one."""
    last = F.lit(agency_daily.agg(F.max("asof_date")).first()[0]).cast("date")
    requests, weekday = F.col("requests"), F.dayofweek("asof_date")
    levels = agency_daily.where(F.col("asof_date") > F.date_sub(last, 364)).groupBy("agency_code").agg(
        F.avg(F.when(F.col("asof_date") > F.date_sub(last, 56), requests)).alias("level"),
        F.avg(requests).alias("year_mean"),
        F.array(*[F.avg(F.when(weekday == k, requests)) for k in range(1, 8)]).alias("weekday_means"))
    lifts = (agency_daily.where("is_holiday").groupBy("holiday_name")
             .agg(((F.sum("requests") + PRIOR_REQUESTS) / (F.sum("avg_requests_last_28day") + PRIOR_REQUESTS)).alias("lift")))
    coming = (holidays.where((F.col("primary_date") > last) & (F.col("primary_date") <= F.date_add(last, days)))
              .join(lifts, "holiday_name").select(F.col("primary_date").alias("forecast_date"), "lift"))
    ahead = levels.withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    ahead = ahead.withColumn("forecast_date", F.date_add(last, F.col("days_ahead")))
    usual = F.coalesce(F.get("weekday_means", F.dayofweek("forecast_date") - 1), F.col("year_mean"))
    factor = (52 * usual + PRIOR_REQUESTS) / (52 * F.col("year_mean") + PRIOR_REQUESTS)
    return (ahead.join(F.broadcast(coming), "forecast_date", "left")
            .select("agency_code", "forecast_date", F.col("days_ahead").cast("long").alias("days_ahead"),
                    (F.col("level") * factor * F.coalesce("lift", F.lit(1.0))).alias("predicted_requests")))


def feature_drift(features: DataFrame, names: list[str], training_from: str = "2019-01-01",
                  scoring_from: str = "2021-01-01") -> DataFrame:
    """How far each agency's features have shifted between the training and the scored period.

    `ks_statistic` is the largest gap between the two distributions. Rows are
    counted per distinct value first, so the running shares read one row per value."""
    scored = F.col("asof_date") >= F.lit(scoring_from).cast("date")
    rows = features.where(F.col("asof_date") >= F.lit(training_from).cast("date")).select(
        "agency_code", scored.alias("scored"), *[F.col(c).cast("double").alias(c) for c in names])
    values = (rows.unpivot(["agency_code", "scored"], names, "feature", "exact")
              .groupBy("agency_code", "feature", F.round("exact", 6).alias("value"))
              .agg(F.count_if(~F.col("scored")).alias("training"), F.count_if("scored").alias("scoring"),
                   F.sum(F.when(~F.col("scored"), F.col("exact"))).alias("training_sum"),
                   F.sum(F.when(F.col("scored"), F.col("exact"))).alias("scoring_sum")))
    series = Window.partitionBy("agency_code", "feature")
    upto = series.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda side: F.try_divide(F.sum(side).over(upto), F.sum(side).over(series))
    return (values.withColumn("gap", F.abs(share("training") - share("scoring")))
            .groupBy("agency_code", "feature")
            .agg(F.sum("training").alias("training_rows"), F.sum("scoring").alias("scoring_rows"),
                 F.try_divide(F.sum("training_sum"), F.sum("training")).alias("training_mean"),
                 F.try_divide(F.sum("scoring_sum"), F.sum("scoring")).alias("scoring_mean"),
                 F.max("gap").alias("ks_statistic"))
            .where("training_rows > 0 and scoring_rows > 0"))

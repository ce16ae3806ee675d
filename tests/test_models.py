"""Training, logging, validation, scoring and the model suite on sf0.01."""

import datetime as dt
import json
import random
import threading
from dataclasses import replace

import pytest
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from civicast.jobs import models
from civicast.jobs.project import Project
from civicast.ml import lifecycle


@pytest.fixture(scope="module")
def trained(spark, medium_dir):
    row = models.train_next_day_model(spark, medium_dir).collect()
    return row


def test_training_frame_holdout_is_latest_fifth(spark, medium_dir):
    frame = models.next_day_training_frame(spark, medium_dir)
    total = frame.count()
    hold = frame.where("is_holdout")
    n_hold = hold.count()
    assert 0 < n_hold <= 0.2 * total
    first_hold = hold.agg(F.min("asof_date")).first()[0]
    assert frame.where(~F.col("is_holdout") & (F.col("asof_date") >= first_hold)).count() == 0
    # adding the latest non-holdout day would exceed the fraction
    last_train = frame.where(~F.col("is_holdout")).agg(F.max("asof_date")).first()[0]
    assert n_hold + frame.where(F.col("asof_date") == last_train).count() > 0.2 * total
    assert "requests_next_7day" not in frame.columns and "has_requests_next_1day" not in frame.columns
    assert frame.where(F.col("requests_next_1day").isNull()).count() == 0


def test_training_log_row(trained):
    assert len(trained) == 1
    assert trained[0].iteration_count > 2  # every tree is shrunk, so boosting runs several rounds
    r = trained[0]
    assert r.model_id == "agency_next_day_requests_gbt_v1_0"
    assert json.loads(r.label_columns) == ["requests_next_1day"]
    info = json.loads(r.training_info)
    assert 1 <= r.iteration_count <= 50 and len(info) == r.iteration_count
    assert all(i["training_loss"] >= 0 and i["holdout_loss"] >= 0 for i in info)
    assert json.loads(r.parameters)["max_iterations"] == 50


def test_rerun_keeps_one_log_row_per_model(spark, medium_dir, trained):
    models.train_next_day_model(spark, medium_dir)
    models.train_citywide_next_day_model(spark, medium_dir)
    log = models.stored_log(spark, medium_dir, "train")
    counts = {r.model_id: r["count"] for r in log.groupBy("model_id").count().collect()}
    assert counts["agency_next_day_requests_gbt_v1_0"] == 1
    assert counts["citywide_next_day_requests_v1_0"] == 1


def test_validation_laws(spark, medium_dir, trained):
    row = models.validate_next_day_model(spark, medium_dir).collect()
    assert len(row) == 1
    m = json.loads(row[0].metrics)
    assert min(m["mean_absolute_error"], m["mean_squared_error"], m["mean_squared_log_error"],
               m["median_absolute_error"]) >= 0
    assert m["mean_absolute_error"] ** 2 <= m["mean_squared_error"] + 1e-12
    assert m["r2_score"] <= m["explained_variance"] + 1e-12 <= 1 + 1e-12


def test_predictions_and_curve(spark, medium_dir, trained):
    preds = models.predict_next_day_requests(spark, medium_dir)
    feats = Project(spark, medium_dir)
    n_rows = feats.agency_daily().where("asof_date >= DATE'2021-01-01'").count()
    assert preds.count() == n_rows
    assert preds.select("model_run_id", "predicted_at").distinct().count() == 1
    curve = models.model_training_curve(spark, medium_dir).collect()
    logged = models.stored_log(spark, medium_dir, "train").where(
        "model_id = 'agency_next_day_requests_gbt_v1_0'").first()
    info = json.loads(logged.training_info)
    assert len(curve) == logged.iteration_count == len(info)
    for c, i in zip(sorted(curve, key=lambda r: r.iteration), info):
        assert c.iteration == i["iteration"]
        assert c.training_loss == pytest.approx(i["training_loss"]) and c.holdout_loss == pytest.approx(i["holdout_loss"])
    imp = models.model_feature_importance(spark, medium_dir).collect()
    assert abs(sum(r.importance for r in imp) - 1) < 1e-9
    assert sorted(r["rank"] for r in imp) == list(range(1, len(imp) + 1))


def test_metrics_on_fixed_predictions(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (0.0, -1.0), (4.0, 6.0)], "y double, p double")
    m = lifecycle.regression_metrics(df, "y", "p").first()
    assert m.mean_absolute_error == pytest.approx(1.0)
    assert m.mean_squared_error == pytest.approx((1 + 0 + 1 + 4) / 4)
    assert m.median_absolute_error == pytest.approx(1.0)


def test_validation_history_reads_whole_json_only(spark):
    from civicast.ml.lifecycle import VALIDATE_LOG_SCHEMA, validation_history
    at = [dt.datetime(2021, 1, day, tzinfo=dt.timezone.utc) for day in (1, 1, 2, 3, 4)]
    # made-up log rows: whole numbers, a cut-off object, a text in place of a number, no object
    metrics = ['{"mean_absolute_error": 5}', '{"x": 1, "mean_absolute_error":7.5}', '{"mean_absolute_error": 3',
               '{"mean_absolute_error": "3", "r2_score": 0.5}', None]
    rows = [(f"r{k}", "n", "v", "m", "t", m, a) for k, (m, a) in enumerate(zip(metrics, at))]
    got = {r.model_run_id: r for r in validation_history(
        spark.createDataFrame(rows + rows[:1], VALIDATE_LOG_SCHEMA)).collect()}
    assert [(got[f"r{k}"].mean_absolute_error, got[f"r{k}"].run_number) for k in range(5)] == [
        (5.0, 1), (7.5, 2), (None, 3), (None, 4), (None, 5)]
    assert got["r1"].mean_absolute_error_change == 2.5 and got["r3"].r2_score == 0.5


def test_few_rows_are_fitted_in_few_tasks(spark):
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        size = lifecycle.ROWS_PER_TASK
        assert [lifecycle.fit_partitions(spark.range(n)) for n in (0, size, 8 * size, 8 * size + 1)] == [8, 8, 8, 9]
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        assert lifecycle.fit_partitions(spark.range(3 * size)) == 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)


def boosting_rows(spark):
    # Made up: a strong category, a weaker number and noise, with unknown numbers among them.
    draw = random.Random(1)
    rows = []
    for k in range(600):
        kind, size, noise = draw.randrange(6), draw.random(), draw.random()
        rows.append((Vectors.dense(kind, float("nan") if k % 50 == 0 else size, noise), 10.0 * (kind in (1, 4)) + (size > 0.7), k % 5 == 0))
    table = spark.createDataFrame(rows, ["x", "y", "held"])
    return VectorIndexer(inputCol="x", outputCol="features", maxCategories=6).fit(table).transform(table).select("features", "y", "held")


def test_forecasts_are_explained(spark, medium_dir):
    rows = models.explain_next_day_forecasts(spark, medium_dir)
    sums = rows.groupBy("agency_code", "asof_date").agg(F.sum("contribution").alias("c"), F.max("base_value").alias("b"), F.max("rank").alias("n"),
                                                        F.max("predicted_requests_next_1day").alias("p"))
    assert sums.where(F.abs(F.col("b") + F.col("c") - F.col("p")) > 1e-6 * F.greatest(F.lit(1.0), F.abs("p"))).isEmpty()
    assert sums.select("n").distinct().count() == 1


def test_all_settings_are_fitted_side_by_side(spark, small_dir, monkeypatch):
    together, fit = threading.Barrier(len(models.TUNED_SETTINGS)), lifecycle.fit

    def short_fit(frame, spec):
        together.wait(timeout=60)
        return fit(frame, replace(spec, parameters={**spec.parameters, "max_iterations": 1}))

    monkeypatch.setattr(lifecycle, "fit", short_fit)
    rows = models.tune_next_day_model(spark, small_dir).collect()
    assert len(rows) == len(models.TUNED_SETTINGS) and sum(r.is_best for r in rows) == 1

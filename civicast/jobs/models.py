"""Model jobs: training frame, training, validation, scoring, importance,
training curve and the model suite, each taking `(spark, data_dir)`.

Models, logs and prediction tables are stored under the build's output
folder: `models/<model_id>`, `logs/ml_fct_train`, `logs/ml_fct_validate`
(both partitioned by model id) and `<prediction table name>`.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import replace
from datetime import datetime
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicast.jobs.project import Project
from civicast.ml import lifecycle
from civicast.ml.spec import AGENCY_NEXT_DAY, CITYWIDE_NEXT_DAY, DEFAULT_SPECS, ModelSpec, select_specs
from civicast.plans import daily, forecast
from civicast.sources.tables import PREDICTION_SCHEMA, read_log, replace_by_key, scan_source
from civicast.sources.versions import exists, read_table, relation

STEPS = ("train", "validate", "predict")


def new_run_id() -> str:
    """A fresh 32-hex-digit run id."""
    return uuid.uuid4().hex


class ModelStore:
    """Where one build keeps its models, logs and prediction tables."""

    def __init__(self, project: Project):
        self.project = project
        self.models_dir = os.path.join(project.out_dir, "models")
        self.train_log = os.path.join(project.out_dir, "logs", "ml_fct_train")
        self.validate_log = os.path.join(project.out_dir, "logs", "ml_fct_validate")

    def features(self, spec: ModelSpec) -> DataFrame:
        """Flat feature rows of the spec's dataset."""
        p = self.project
        if spec.dataset == "agency":
            return daily.flatten_windows(daily.agency_daily_features(p.agency_daily()))
        if spec.dataset == "citywide":
            return daily.citywide_daily_features(p.citywide_daily())
        raise ValueError(f"unknown dataset {spec.dataset!r}")

    def training_frame(self, spec: ModelSpec) -> DataFrame:
        """The spec's training frame, stored once per build: fitting makes many
        passes over it and the curve, validation and importance reread it."""
        return self.project.stored_once(f"training_frame_{spec.model_id}",
                                        lambda: lifecycle.training_frame(self.features(spec), spec),
                                        ("service_requests", "holidays"))

    def log_training(self, spec: ModelSpec, model: lifecycle.ForecastModel, run_id: str, now: datetime) -> None:
        """Replace the training log row of the spec's model id."""
        row = lifecycle.training_log_row(self.project.spark, spec, run_id, model.curve, now)
        replace_by_key(row, self.train_log, "model_id", lifecycle.TRAIN_LOG_SCHEMA)

    def has_model(self, spec: ModelSpec) -> bool:
        return exists(self.project.spark, os.path.join(lifecycle.model_path(self.models_dir, spec), "trees"))

    def train(self, spec: ModelSpec, run_id: str, now: datetime | None = None) -> DataFrame | None:
        return lifecycle.train_and_log(self.project.spark, self.training_frame(spec), spec, self.models_dir,
                                       self.train_log, run_id, now)

    def ensure_model(self, spec: ModelSpec):
        """The saved model, trained and logged first when none is saved yet."""
        if not self.has_model(spec):
            self.train(spec, new_run_id())
        return lifecycle.load_model(self.project.spark, self.models_dir, spec)

    def validate(self, spec: ModelSpec, run_id: str, now: datetime | None = None) -> DataFrame | None:
        """Evaluate the saved model on the spec's validation data, by default the
        training holdout; it is an error if no model is saved."""
        if not spec.include_in_run:
            return None
        if spec.validation_data:
            rows = spec.validation_data(self.features(spec)).where(F.col(f"has_{spec.label}"))
        else:
            rows = self.training_frame(spec).where("is_holdout")
        return lifecycle.validate_and_log(self.project.spark, rows, spec, self.models_dir, self.validate_log, run_id, now)

    def predict(self, spec: ModelSpec, run_id: str, now: datetime | None = None) -> DataFrame | None:
        """Score the spec's rows and replace its prediction table; it is an error if no model is saved."""
        if not spec.include_in_forecast:
            return None
        model = lifecycle.load_model(self.project.spark, self.models_dir, spec)
        rows = lifecycle.scoring_rows(self.features(spec), spec)
        scored = lifecycle.predict(model, rows, spec, run_id, now or lifecycle.utc_now())
        return self.project.store(spec.prediction_table, scored)


def next_day_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled 2019-2020 agency feature rows with the sequential holdout flag."""
    return ModelStore(Project(spark, data_dir)).training_frame(AGENCY_NEXT_DAY)


def _train(spark: SparkSession, data_dir: str, spec: ModelSpec) -> DataFrame:
    store = ModelStore(Project(spark, data_dir))
    row = store.train(spec, new_run_id())
    if row is None:
        return spark.createDataFrame([], lifecycle.TRAIN_LOG_SCHEMA)
    return row


def train_next_day_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and log the per-agency next-day forecaster; returns its log row."""
    return _train(spark, data_dir, AGENCY_NEXT_DAY)


def train_citywide_next_day_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and log the citywide next-day forecaster; returns its log row."""
    return _train(spark, data_dir, CITYWIDE_NEXT_DAY)


def validate_next_day_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the per-agency forecaster, trained first if none is saved, on its holdout and log the metrics."""
    store = ModelStore(Project(spark, data_dir))
    store.ensure_model(AGENCY_NEXT_DAY)
    row = store.validate(AGENCY_NEXT_DAY, new_run_id())
    return row if row is not None else spark.createDataFrame([], lifecycle.VALIDATE_LOG_SCHEMA)


def _predict(spark: SparkSession, data_dir: str, spec: ModelSpec) -> DataFrame:
    store = ModelStore(Project(spark, data_dir))
    store.ensure_model(spec)
    out = store.predict(spec, new_run_id())
    return out if out is not None else spark.createDataFrame([], PREDICTION_SCHEMA)


def predict_next_day_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score agency feature rows from 2021 on, training first if no model is saved, and replace the prediction table."""
    return _predict(spark, data_dir, AGENCY_NEXT_DAY)


def predict_citywide_next_day_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score citywide feature rows from 2021 on, training first if no model is saved, and replace their own table."""
    return _predict(spark, data_dir, CITYWIDE_NEXT_DAY)


def model_validation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept validation log of all models, metrics as columns, runs numbered per model."""
    return lifecycle.validation_history(scan_source(spark, data_dir, "model_validations"))


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global importance of each input feature of the saved per-agency forecaster."""
    store = ModelStore(Project(spark, data_dir))
    model = store.ensure_model(AGENCY_NEXT_DAY)
    return lifecycle.feature_importance(spark, model, store.training_frame(AGENCY_NEXT_DAY), AGENCY_NEXT_DAY)


def explain_next_day_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to or takes from every next-day forecast of the saved per-agency forecaster."""
    store = ModelStore(Project(spark, data_dir))
    spec = AGENCY_NEXT_DAY
    model = store.ensure_model(spec)
    return lifecycle.explained_predictions(model, lifecycle.scoring_rows(store.features(spec), spec), spec,
                                           lifecycle.feature_columns(store.training_frame(spec), spec))


# Changes to the forecaster's parameters that a tuning run compares; the first changes nothing.
TUNED_SETTINGS = ({}, {"l1_reg": 100.0}, {"l2_reg": 100.0}, {"max_tree_depth": 3})
TUNING_SCHEMA = ("l1_reg double, l2_reg double, max_tree_depth bigint, training_rows bigint, holdout_rows bigint, "
                 "iteration_count bigint, mean_absolute_error double, mean_squared_error double, constant_mean_squared_error double, "
                 "is_best boolean")


def tune_model(spark: SparkSession, data_dir: str, base: ModelSpec, settings=TUNED_SETTINGS, parallel: int = 4) -> DataFrame:
    """Fit `base` once per setting, log each as an experiment of its own and save the one with the
    smallest squared error on the holdout days. The model, log rows and predictions of `base` stay."""
    store = ModelStore(Project(spark, data_dir))
    frame = store.training_frame(base)
    label = F.col(base.label).cast("double")
    mean = frame.where("NOT is_holdout").agg(F.avg(label)).first()[0] or 0.0
    held, trained, constant = frame.agg(F.count_if("is_holdout"), F.count_if(~F.col("is_holdout")),
                                        F.avg(F.when(F.col("is_holdout"), (label - mean) ** 2))).first()
    run_id, now = new_run_id(), lifecycle.utc_now()

    def run(change: dict):
        name = "_".join([base.model_name, "tuned", *(f"{k}_{v}" for k, v in change.items())]).replace(".", "_")
        spec = replace(base, model_name=name, lifecycle="experiment", parameters={**base.parameters, **change})
        model = lifecycle.fit(frame, spec)
        store.log_training(spec, model, run_id, now)
        error = lifecycle.regression_metrics(model.transform(frame.where("is_holdout")), spec.label, spec.outcome_field).first()
        p = spec.parameters
        return spec, model, (float(p["l1_reg"]), float(p["l2_reg"]), int(p["max_tree_depth"]), trained, held,
                             model.iteration_count(), error.mean_absolute_error, error.mean_squared_error, constant)

    with ThreadPool(parallel) as pool:
        results = pool.map(run, settings)
    spec, model, best = min(results, key=lambda r: (r[2][7], *r[2][:3]))
    model.save(spark, lifecycle.model_path(store.models_dir, spec))
    return spark.createDataFrame([(*row, row is best) for _, _, row in results], TUNING_SCHEMA)


def tune_next_day_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regularization and depth settings of the per-agency forecaster on its holdout days."""
    return tune_model(spark, data_dir, AGENCY_NEXT_DAY)


def model_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and holdout loss after each kept iteration of the saved forecaster."""
    store = ModelStore(Project(spark, data_dir))
    spec = AGENCY_NEXT_DAY
    model = store.ensure_model(spec)
    curve = lifecycle.training_curve(model, store.training_frame(spec), spec)
    rows = [(spec.model_id, c["iteration"], c["training_loss"], c["holdout_loss"]) for c in curve]
    return spark.createDataFrame(rows, "model_id string, iteration bigint, training_loss double, holdout_loss double")


def run_models(spark: SparkSession, data_dir: str, specs=DEFAULT_SPECS, name: str | None = None,
               lifecycle_filter: str | None = None, steps=STEPS, now: datetime | None = None, parallel: int = 1) -> DataFrame:
    """Train, validate and score every selected spec in that order under one
    run id; one status row per spec and wanted step. `parallel` specs run at a
    time: fitting is a chain of short jobs that leaves most of a cluster idle."""
    unknown = [s for s in steps if s not in STEPS]
    if unknown:
        raise ValueError(f"unknown step(s) {unknown}; choose from {STEPS}")
    chosen = select_specs(specs, name, lifecycle_filter)
    store = ModelStore(Project(spark, data_dir))
    run_id = new_run_id()
    stamp = now or lifecycle.utc_now()

    def run(spec: ModelSpec) -> list[tuple]:
        rows = []
        for order, step in enumerate(STEPS, start=1):
            if step not in steps:
                continue
            included = spec.include_in_forecast if step == "predict" else spec.include_in_run
            if included:
                getattr(store, step)(spec, run_id, stamp)
            rows.append((spec.model_id, step, order, "done" if included else "skipped", run_id))
        return rows

    with ThreadPool(parallel) as pool:
        rows = [row for status in pool.map(run, chosen) for row in status]
    return spark.createDataFrame(rows, "model_id string, step string, step_order bigint, status string, "
                                       "model_run_id string")


def run_model_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model suite over the default spec (the per-agency forecaster) with every step."""
    return run_models(spark, data_dir)


def own_model_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate and score the per-agency forecaster, then report its own
    predictions against actual counts and baselines; exposed as a view."""
    run_models(spark, data_dir, specs=(AGENCY_NEXT_DAY,))
    project = Project(spark, data_dir)
    project.agency_daily()
    return project.view("own_model_forecast_report", forecast.FORECAST_REPORT,
                        predictions=relation(project.path(AGENCY_NEXT_DAY.prediction_table)),
                        daily=relation(project.path("agency_daily_metrics")))


def backtest_spec(year: int) -> ModelSpec:
    """The per-agency forecaster trained on the two years before `year` and tested on `year`."""
    def years(first: int, last: int):
        return lambda features: features.where(F.col("asof_date").between(
            F.lit(f"{first}-01-01").cast("date"), F.lit(f"{last}-12-31").cast("date")))

    return replace(AGENCY_NEXT_DAY, model_name=f"agency_next_day_backtest_{year}", output_table=None,
                   training_data=years(year - 2, year - 1), validation_data=years(year, year),
                   prediction_data=years(year, year))


def backtest_next_day_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate and score the per-agency forecaster for every year that has
    two years of data before it; errors per year beside those of two simple forecasts."""
    store = ModelStore(Project(spark, data_dir))
    features = store.features(AGENCY_NEXT_DAY)
    present = {r.year for r in features.select(F.year("asof_date").alias("year")).distinct().collect()}
    specs = [backtest_spec(y) for y in sorted(present) if {y - 1, y - 2} <= present]
    if specs:
        run_models(spark, data_dir, specs=specs, parallel=len(specs))
    predictions = spark.createDataFrame([], PREDICTION_SCHEMA)
    for spec in specs:
        predictions = predictions.unionByName(read_table(spark, store.project.path(spec.prediction_table)))
    return forecast.backtest_errors(features, predictions)


def stored_log(spark: SparkSession, data_dir: str, which: str = "train") -> DataFrame:
    """Read a model log of a build (missing columns read NULL)."""
    store = ModelStore(Project(spark, data_dir))
    path, schema = ((store.train_log, lifecycle.TRAIN_LOG_SCHEMA) if which == "train"
                    else (store.validate_log, lifecycle.VALIDATE_LOG_SCHEMA))
    return read_log(spark, path, schema).select(*[F.col(f.name) for f in schema.fields])

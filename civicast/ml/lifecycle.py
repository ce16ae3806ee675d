"""Train, log, validate, score and explain a next-day forecaster with MLlib.

Training is one boosted-tree regressor over all keys at once (MLlib trees
fitted round by round, see `civicast.ml.boosting`), with a sequential holdout
that drives early stopping. Logs are Parquet tables
partitioned by model id: a run computes its row first and then overwrites
only its own model id's partition, so reruns leave one row per id and other
ids are untouched.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civicast.ml.boosting import BoostedTrees, BoostParams, fit_boosted
from civicast.ml.spec import ModelSpec
from civicast.sources.tables import replace_by_key, schema_of

TRAIN_LOG_SCHEMA = schema_of(
    "model_run_id string, model_name string, model_version string, model_id string, model_type string, "
    "lifecycle string, model_interval string, label_columns string, parameters string, "
    "iteration_count bigint, training_info string, trained_at timestamp")

VALIDATE_LOG_SCHEMA = schema_of(
    "model_run_id string, model_name string, model_version string, model_id string, model_type string, "
    "metrics string, evaluated_at timestamp")

def utc_now() -> datetime:
    return datetime.now(timezone.utc)


# training frame ----------------------------------------------------------------

def sequential_holdout(df: DataFrame, date_col: str = "asof_date", fraction: float = 0.2) -> DataFrame:
    """Flag the latest whole days whose rows, with all later days, make at
    most `fraction` of the rows.

    Rows are counted per day (one row per day reaches the window), the
    suffix sums run over days in one small task, and the day flags are
    broadcast back: their number is bounded by the days in the range."""
    per_day = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("__n"))
    w_all = Window.orderBy(F.col(date_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("__n").over(Window.partitionBy())
    flags = per_day.select(date_col, (F.sum("__n").over(w_all) <= total * F.lit(fraction)).alias("is_holdout"))
    return df.join(F.broadcast(flags), date_col, "left").select(*df.columns, "is_holdout")


def training_frame(features: DataFrame, spec: ModelSpec) -> DataFrame:
    """Labelled rows of the spec's training data, by default its training years,
    with id fields, label, features and the holdout flag. Rows whose label is
    unknown are left out."""
    if spec.training_data:
        rows = spec.training_data(features)
    else:
        lo, hi = spec.train_years
        rows = features.where((F.col("asof_date") >= F.lit(f"{lo}-01-01").cast("date"))
                              & (F.col("asof_date") <= F.lit(f"{hi}-12-31").cast("date")))
    rows = rows.where(F.col(f"has_{spec.label}"))
    cols = spec.features(rows.columns)
    frame = rows.select(*[k for k in spec.keys if k != "asof_date"], "asof_date", spec.label,
                        *[c for c in cols if c not in spec.keys])
    return sequential_holdout(frame, "asof_date", float(spec.parameters.get("data_split_eval_fraction", 0.2)))


def feature_columns(frame: DataFrame, spec: ModelSpec) -> list[str]:
    """Feature columns of a training frame, in frame order."""
    return [c for c in frame.columns if c not in ("asof_date", spec.label, "is_holdout")]


# pipeline ------------------------------------------------------------------------

def build_preparation(frame: DataFrame, spec: ModelSpec) -> Pipeline:
    """String features indexed (unseen values kept) and all features
    assembled into one vector column."""
    feats = feature_columns(frame, spec)
    strings = [c for c in feats if isinstance(frame.schema[c].dataType, StringType)]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep") for c in strings]
    assembled = [f"{c}__idx" if c in strings else c for c in feats]
    return Pipeline(stages=[*indexers, VectorAssembler(inputCols=assembled, outputCol="__features",
                                                       handleInvalid="keep")])


def _column_fraction(p: dict) -> str:
    """Per-node feature fraction: the product of the per-tree, per-level and
    per-node column sampling rates (MLlib samples columns per node only)."""
    frac = 1.0
    for k in ("colsample_bytree", "colsample_bylevel", "colsample_bynode"):
        frac *= float(p.get(k, 1.0))
    return "all" if frac >= 1.0 else repr(round(frac, 6))


def boost_params(spec: ModelSpec, seed: int = 7, categories: int = 0) -> BoostParams:
    """The spec's parameters in the booster's terms. A tree needs a bin for
    each of the `categories` of its largest string feature."""
    p = spec.parameters
    return BoostParams(
        max_iterations=int(p.get("max_iterations", 50)), learning_rate=float(p.get("learn_rate", 0.1)),
        max_depth=int(p.get("max_tree_depth", 6)), min_instances=int(p.get("min_tree_child_weight", 1)),
        min_info_gain=float(p.get("min_split_loss", 0.0)), subsample=float(p.get("subsample", 0.8)),
        feature_fraction=_column_fraction(p), l1=float(p.get("l1_reg", 0.0)), l2=float(p.get("l2_reg", 0.0)), tolerance=float(p.get("min_rel_progress", 0.001)),
        early_stop=bool(p.get("early_stop", True)), max_bins=max(256, categories), seed=seed)


class ForecastModel:
    """Feature preparation plus boosted trees; `transform` adds the spec's
    `predicted_<label>` column."""

    def __init__(self, prep: PipelineModel, boosted: BoostedTrees, curve: list[dict] | None = None):
        self.prep, self.boosted, self.curve = prep, boosted, curve or []

    def transform(self, df: DataFrame) -> DataFrame:
        return self.boosted.transform(self.prep.transform(df)).drop(self.boosted.features_col)

    def iteration_count(self) -> int:
        return len(self.boosted.trees)

    def save(self, spark: SparkSession, path: str) -> None:
        self.prep.write().overwrite().save(os.path.join(path, "prep"))
        self.boosted.save(spark, os.path.join(path, "trees"))

    @classmethod
    def load(cls, spark: SparkSession, path: str, spec: ModelSpec) -> "ForecastModel":
        return cls(PipelineModel.load(os.path.join(path, "prep")),
                   BoostedTrees.load(spark, os.path.join(path, "trees"), "__features", spec.outcome_field))


def model_path(models_dir: str, spec: ModelSpec) -> str:
    return os.path.join(models_dir, spec.model_id)


# Training rows that make a task of their own worth it. Each level of each tree starts all
# tasks anew, and each of them hands on counts for every node, feature and bin, however few rows it has.
ROWS_PER_TASK = 20_000
# Tasks that few rows are spread over.
LEAST_TASKS = 8


def fit_partitions(frame: DataFrame) -> int:
    """Partitions to fit on: a few, or as many as the rows need, at most the session's shuffle partitions."""
    return min(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), max(LEAST_TASKS, -(-frame.count() // ROWS_PER_TASK)))


def fit(frame: DataFrame, spec: ModelSpec, seed: int = 7) -> ForecastModel:
    """Fit the model: non-holdout rows train, holdout rows stop early."""
    # A fixed row order and partitioning make the row subsampling, and so
    # the fitted trees, repeatable for the same data and seed.
    keys = [c for c in spec.keys if c in frame.columns]
    n = fit_partitions(frame)
    data = (frame.withColumn(spec.label, F.col(spec.label).cast("double"))
            .repartitionByRange(n, *keys).sortWithinPartitions(*keys))
    prep = build_preparation(data, spec).fit(data)
    # Unseen values get a category of their own beside the labels.
    categories = max((len(stage.labels) + 1 for stage in prep.stages if isinstance(stage, StringIndexerModel)), default=0)
    boosted, curve = fit_boosted(prep.transform(data), "__features", spec.label, "is_holdout",
                                 boost_params(spec, seed, categories), prediction_col=spec.outcome_field)
    return ForecastModel(prep, boosted, curve)


def training_curve(model: ForecastModel, frame: DataFrame, spec: ModelSpec) -> list[dict]:
    """Mean squared error after each kept iteration on training and holdout rows."""
    prep = model.prep.transform(frame.withColumn(spec.label, F.col(spec.label).cast("double")))
    train = model.boosted.loss_per_iteration(prep.where(~F.col("is_holdout")), spec.label)
    hold = model.boosted.loss_per_iteration(prep.where(F.col("is_holdout")), spec.label)
    return [{"iteration": i + 1, "training_loss": float(a), "holdout_loss": float(b)}
            for i, (a, b) in enumerate(zip(train, hold))]


def training_log_row(spark: SparkSession, spec: ModelSpec, run_id: str, curve: list[dict],
                     trained_at: datetime) -> DataFrame:
    """The one-row training log entry of a run."""
    row = (run_id, spec.model_name, spec.model_version, spec.model_id, spec.model_type, spec.lifecycle,
           spec.model_interval, json.dumps([spec.label]), json.dumps(spec.parameters, sort_keys=True),
           len(curve), json.dumps(curve), trained_at)
    return spark.createDataFrame([row], TRAIN_LOG_SCHEMA)


def train_and_log(spark: SparkSession, frame: DataFrame, spec: ModelSpec, models_dir: str, log_path: str,
                  run_id: str, now: datetime | None = None) -> DataFrame | None:
    """Fit, save under the model id (replacing an earlier model), and replace
    the model id's training log row. Returns the log row, or None when the
    spec is not included in runs."""
    if not spec.include_in_run:
        return None
    model = fit(frame, spec)
    model.save(spark, model_path(models_dir, spec))
    row = training_log_row(spark, spec, run_id, model.curve, now or utc_now())
    return replace_by_key(row, log_path, "model_id", TRAIN_LOG_SCHEMA).where(F.col("model_id") == spec.model_id)


def load_model(spark: SparkSession, models_dir: str, spec: ModelSpec) -> ForecastModel:
    path = model_path(models_dir, spec)
    try:
        return ForecastModel.load(spark, path, spec)
    except Exception as exc:
        raise FileNotFoundError(f"no saved model for {spec.model_id} at {path}") from exc


# validation ----------------------------------------------------------------------

def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row of regression metrics in a single aggregate: mean absolute,
    mean squared, mean squared log (predictions below 0 read as 0) and median
    absolute error, R squared and explained variance."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    err = y - p
    log_err = F.log1p(F.greatest(p, F.lit(0.0))) - F.log1p(F.greatest(y, F.lit(0.0)))
    agg = scored.agg(
        F.avg(F.abs(err)).alias("mean_absolute_error"),
        F.avg(err * err).alias("mean_squared_error"),
        F.avg(log_err * log_err).alias("mean_squared_log_error"),
        F.median(F.abs(err)).alias("median_absolute_error"),
        F.sum(err * err).alias("__sse"),
        F.var_pop(y).alias("__var_y"),
        F.count(F.lit(1)).alias("__n"),
        F.var_pop(err).alias("__var_e"),
    )
    sst = F.col("__var_y") * F.col("__n")
    return agg.select(
        "mean_absolute_error", "mean_squared_error", "mean_squared_log_error", "median_absolute_error",
        (F.lit(1.0) - F.try_divide(F.col("__sse"), sst)).alias("r2_score"),
        (F.lit(1.0) - F.try_divide(F.col("__var_e"), F.col("__var_y"))).alias("explained_variance"),
    )


def validate_and_log(spark: SparkSession, rows: DataFrame, spec: ModelSpec, models_dir: str, log_path: str,
                     run_id: str, now: datetime | None = None) -> DataFrame | None:
    """Score labelled rows with the saved model and replace the model id's
    validation log row. None when the spec is not included in runs."""
    if not spec.include_in_run:
        return None
    model = load_model(spark, models_dir, spec)
    labelled = rows.withColumn(spec.label, F.col(spec.label).cast("double"))
    metrics = regression_metrics(model.transform(labelled), spec.label, spec.outcome_field)
    metric_cols = metrics.columns
    row = metrics.select(
        F.lit(run_id).alias("model_run_id"), F.lit(spec.model_name).alias("model_name"),
        F.lit(spec.model_version).alias("model_version"), F.lit(spec.model_id).alias("model_id"),
        F.lit(spec.model_type).alias("model_type"),
        F.to_json(F.struct(*metric_cols), {"ignoreNullFields": "false"}).alias("metrics"),
        F.lit(now or utc_now()).alias("evaluated_at"))
    # The one-row result is computed in full before the log is touched.
    computed = spark.createDataFrame(row.collect(), VALIDATE_LOG_SCHEMA)
    return replace_by_key(computed, log_path, "model_id", VALIDATE_LOG_SCHEMA).where(
        F.col("model_id") == spec.model_id)


METRICS = ("mean_absolute_error", "mean_squared_error", "mean_squared_log_error", "median_absolute_error", "r2_score",
           "explained_variance")


def validation_history(log: DataFrame) -> DataFrame:
    """One row per run and model with its metrics as columns, its place among the
    model's runs and the change of the mean absolute error since the run before.

    Repeated rows count once. A metric that is missing or no number is NULL, as
    are all metrics of a row whose JSON is not complete."""
    columns = [f.name for f in VALIDATE_LOG_SCHEMA.fields]
    # try_parse_json accepts a whole JSON value only, and try_variant_get numbers of either form.
    parsed = F.try_parse_json("metrics")
    number = lambda name: F.when(
        F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant")).rlike("^(BIGINT|DOUBLE|DECIMAL.*)$"),
        F.try_variant_get(parsed, f"$.{name}", "double"))
    runs = Window.partitionBy("model_id").orderBy("evaluated_at", "model_run_id")
    rows = log.select(*columns).dropDuplicates(["model_id", "model_run_id"])
    return rows.select(*columns, *[number(m).alias(m) for m in METRICS]).withColumns({
        "run_number": F.row_number().over(runs).cast("long"),
        "mean_absolute_error_change": F.col("mean_absolute_error") - F.lag("mean_absolute_error").over(runs)})


# scoring ---------------------------------------------------------------------------

def scoring_rows(features: DataFrame, spec: ModelSpec) -> DataFrame:
    """The spec's prediction data, by default all rows from its first prediction year on, unknown labels included."""
    if spec.prediction_data:
        return spec.prediction_data(features)
    return features.where(F.col("asof_date") >= F.lit(f"{spec.predict_min_year}-01-01").cast("date"))


def predict(model: ForecastModel, rows: DataFrame, spec: ModelSpec, run_id: str,
            now: datetime | None = None) -> DataFrame:
    """Id fields, the prediction as `predicted_<label>`, the model's identity
    and one scoring time shared by every row."""
    missing = [k for k in spec.keys if k not in rows.columns]
    if missing:
        raise ValueError(f"prediction data lacks id fields {missing}")
    scored = model.transform(rows)
    if spec.outcome_field not in scored.columns:
        raise ValueError(f"model output lacks {spec.outcome_field}")
    return scored.select(
        *spec.keys, F.col(spec.outcome_field).cast("double").alias(spec.outcome_field),
        F.lit(run_id).alias("model_run_id"), F.lit(spec.model_name).alias("model_name"),
        F.lit(spec.model_version).alias("model_version"), F.lit(spec.model_id).alias("model_id"),
        F.lit(spec.model_type).alias("model_type"), F.lit(now or utc_now()).alias("predicted_at"))


# explanation -------------------------------------------------------------------------

def contributions(model: ForecastModel, rows: DataFrame) -> DataFrame:
    """Rows with their prediction and `contributions`, an array with what each feature adds to it."""
    prepared = model.prep.transform(rows)
    return model.boosted.transform(prepared.withColumn("contributions", model.boosted.contributions())).drop(
        model.boosted.features_col)


def feature_importance(spark: SparkSession, model: ForecastModel, frame: DataFrame, spec: ModelSpec) -> DataFrame:
    """Mean absolute contribution of each input feature over the frame, as a
    share of all features', ranked (ties to the smaller name)."""
    feats = feature_columns(frame, spec)
    size = contributions(model, frame).agg(
        *[F.avg(F.abs(F.get("contributions", F.lit(i)))) for i in range(len(feats))]).first()
    total = sum(v or 0.0 for v in size)
    rows = [(f, (v or 0.0) / total if total else 1 / len(feats)) for f, v in zip(feats, size)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("long"))


def explained_predictions(model: ForecastModel, rows: DataFrame, spec: ModelSpec, feats: list[str]) -> DataFrame:
    """One row per scored row and feature: the requests by which it moves the prediction from the usual one."""
    order = F.array_sort(F.transform("contributions", lambda c, i: F.struct(
        (-F.abs(c)).alias("size"), F.get(F.array(*map(F.lit, feats)), i).alias("feature"), c.alias("contribution"))))
    explained = contributions(model, rows).select(*spec.keys, spec.outcome_field, F.posexplode(order).alias("place", "f"))
    return explained.select("agency_code", "asof_date", "f.feature", F.col(spec.outcome_field), F.lit(model.boosted.base_value()).alias(
        "base_value"), "f.contribution", (F.col("place") + 1).cast("long").alias("rank"))

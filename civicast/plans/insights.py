"""Monthly text summaries: a JSON metrics payload and a prompt per month, and
a batch job that hands each prompt to a pluggable text generator.

Generation runs in `mapInPandas`, one call per month row. A failed call is
reported in its own row; the job itself does not fail. Results are stored month
by month, so later runs and reads do not call the generator again.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime
from multiprocessing.pool import ThreadPool

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicast.sources.tables import read_log, replace_by_key, schema_of

# Fields of the monthly metrics payload, in order.
PAYLOAD_FIELDS = [
    "agency_count", "holiday_count", "request_days", "requests", "requests_next_1month",
    "requests_next_12month", "requests_last_3month", "requests_last_6month", "requests_last_12month",
    "avg_requests_prev_3month", "avg_requests_prev_6month", "avg_requests_prev_12month",
]

PROMPT_INTRO = (
    "You are an analyst of city service requests. In two or three sentences, summarize the citywide "
    "request activity for {month}, commenting on seasonality, trend and any anomalies. "
    "The metrics below are JSON. The requests_next_* fields are the actual request counts of the "
    "following months, recorded later, not forecasts; the requests_last_* fields are trailing sums "
    "and the avg_requests_prev_* fields are monthly means of the preceding periods. Metrics: "
)

INSIGHT_SCHEMA = ("insight_id string, asof_month_date date, generated_at timestamp, insight_summary string, "
                  "full_response string")

Generator = Callable[[str], dict]


def monthly_insight_payloads(monthly: DataFrame, min_year: int = 2021) -> DataFrame:
    """One row per month from `min_year`: id, month label, JSON payload and prompt."""
    rows = monthly.where(F.col("asof_year") >= min_year)
    label = F.date_format("asof_month_date", "MMMM yyyy")
    payload = F.to_json(F.struct(*[F.col(c) for c in PAYLOAD_FIELDS]), {"ignoreNullFields": "false"})
    intro_parts = PROMPT_INTRO.split("{month}")
    prompt = F.concat(F.lit(intro_parts[0]), label, F.lit(intro_parts[1]), payload)
    return rows.select(F.date_format("asof_month_date", "yyyy-MM").alias("insight_id"), "asof_month_date",
                       label.alias("month_label"), payload.alias("metrics_text"), prompt.alias("prompt_text"))


def offline_generator(prompt: str) -> dict:
    """Deterministic, offline stand-in for a language model: a template summary
    built from the payload in the prompt, labelled as such in the response."""
    start = prompt.find("{")
    metrics = json.loads(prompt[start:]) if start >= 0 else {}
    requests = metrics.get("requests")
    prev3 = metrics.get("avg_requests_prev_3month")
    parts = [f"Requests this month: {requests if requests is not None else 'unknown'}."]
    if requests is not None and prev3:
        change = requests / prev3 - 1
        trend = "above" if change > 0 else "below" if change < 0 else "level with"
        parts.append(f"That is {abs(change):.1%} {trend} the mean of the previous three months.")
    days = metrics.get("request_days")
    holidays = metrics.get("holiday_count")
    parts.append(f"The month had {days} days with requests and {holidays} holiday periods.")
    text = " ".join(parts)
    return {"text": text, "generator": "offline-template", "deterministic": True,
            "note": "generated offline from the metrics by a fixed template, not by a language model"}


def _generate_batches(generator: Generator, generated_at: datetime):
    def answer(prompt: str) -> tuple[str | None, str]:
        try:
            response = generator(prompt)
            return response.get("text"), json.dumps(response, sort_keys=True, default=str)
        except Exception as exc:  # reported in the row, the job goes on
            return None, json.dumps({"error": f"{type(exc).__name__}: {exc}"})

    def run(batches):
        for pdf in batches:
            answers = [answer(prompt) for prompt in pdf["prompt_text"]]
            yield pd.DataFrame({
                "insight_id": pdf["insight_id"], "asof_month_date": pdf["asof_month_date"],
                "generated_at": pd.Series([generated_at] * len(pdf), dtype="object"),
                "insight_summary": [a[0] for a in answers], "full_response": [a[1] for a in answers],
            })
    return run


def generate_insights(payloads: DataFrame, generated_at: datetime, generator: Generator = offline_generator,
                      rows_per_task: int = 64, calls_dir: str | None = None, parallel: int = 8) -> DataFrame:
    """One generator call per payload row; `generated_at` is the run's time.

    With `calls_dir`, a folder on any storage that Spark can write, each month
    is a small job of its own whose result is stored there as soon as it is
    made, `parallel` at a time. A job that is run again takes the stored months
    from there and calls the generator for the missing ones only. Without it,
    months are spread over tasks of at most `rows_per_task`."""
    spark = payloads.sparkSession
    generate = _generate_batches(generator, generated_at)
    prompts = payloads.select("insight_id", "asof_month_date", "prompt_text")
    if not calls_dir:
        n_parts = max(1, -(-payloads.count() // rows_per_task))
        return prompts.repartition(n_parts, "insight_id").mapInPandas(generate, INSIGHT_SCHEMA)
    schema = schema_of(INSIGHT_SCHEMA)
    stored = {r.insight_id for r in read_log(spark, calls_dir, schema).select("insight_id").collect()}

    def call(row) -> None:
        month = spark.createDataFrame([row], prompts.schema).coalesce(1)
        replace_by_key(month.mapInPandas(generate, INSIGHT_SCHEMA), calls_dir, "insight_id", schema)

    # One prompt a month: a handful of rows a year.
    with ThreadPool(parallel) as pool:
        pool.map(call, [row for row in prompts.collect() if row.insight_id not in stored])
    return read_log(spark, calls_dir, schema)

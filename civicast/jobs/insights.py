"""Monthly insight jobs: payloads and prompts, and stored generated summaries."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from civicast.jobs.project import Project
from civicast.ml.lifecycle import utc_now
from civicast.plans import insights, rollups


def _payloads(project: Project) -> DataFrame:
    return insights.monthly_insight_payloads(rollups.citywide_monthly_metrics(project.agency_daily()))


def monthly_insight_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month from 2021: JSON metrics payload and the generator's prompt."""
    return _payloads(Project(spark, data_dir))


def monthly_insights(spark: SparkSession, data_dir: str, generator=insights.offline_generator) -> DataFrame:
    """Generate each month's summary once and store the results as a table.

    Later reads use the stored rows, so the generator is called once per
    month and run."""
    p = Project(spark, data_dir)
    calls = os.path.join(p.out_dir, "monthly_insights_calls", uuid.uuid4().hex)
    generated = insights.generate_insights(_payloads(p), utc_now(), generator, calls_dir=calls)
    return p.store("monthly_insights", generated)

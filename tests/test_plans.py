"""Plan shape: filters reach the scan, only the text generator uses Python,
and one panel's window block needs one shuffle of the panel."""

from civicast.jobs.project import Project
from civicast.plans import analytics, insights


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_panels_and_reports(spark, small_dir):
    p = Project(spark, small_dir)
    for df in (p.agency_daily(), analytics.request_quality_report(p.requests()),
               analytics.latest_request_versions(p.requests())):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_generator_runs_in_pandas_batches(spark, small_dir):
    p = Project(spark, small_dir)
    import datetime as dt
    payloads = insights.monthly_insight_payloads(
        __import__("civicast.plans.rollups", fromlist=["x"]).citywide_monthly_metrics(p.agency_daily()))
    out = insights.generate_insights(payloads, dt.datetime(2024, 1, 1))
    assert "MapInPandas" in plan_text(out) or "PythonMapInArrow" in plan_text(out)


def test_scan_prunes_columns(spark, small_dir):
    p = Project(spark, small_dir)
    df = analytics.hourly_request_profile(p.clean())
    df._jdf.queryExecution().executedPlan()
    scan = [line for line in df._jdf.queryExecution().sparkPlan().toString().split("\n") if "FileScan" in line]
    assert scan and "resolution_description" not in scan[0]


def test_generator_failure_is_reported_in_row(spark, small_dir):
    import datetime as dt
    import json
    from civicast.plans.rollups import citywide_monthly_metrics

    def broken(prompt):
        raise RuntimeError("service unavailable")

    payloads = insights.monthly_insight_payloads(citywide_monthly_metrics(Project(spark, small_dir).agency_daily()))
    rows = insights.generate_insights(payloads, dt.datetime(2024, 1, 1), broken).collect()
    assert rows and all(r.insight_summary is None for r in rows)
    assert all("service unavailable" in json.loads(r.full_response)["error"] for r in rows)


def test_generator_called_once_per_month_even_when_rerun(spark, small_dir, tmp_path):
    import datetime as dt
    from civicast.plans.rollups import citywide_monthly_metrics

    payloads = insights.monthly_insight_payloads(citywide_monthly_metrics(Project(spark, small_dir).agency_daily()))
    calls = str(tmp_path / "calls")
    first = {r.insight_id: r.insight_summary for r in
             insights.generate_insights(payloads, dt.datetime(2024, 1, 1), calls_dir=calls).collect()}

    def must_not_run(prompt):
        raise AssertionError("generator called twice for one month")

    # evaluating the plan again, as a retried task would, reuses the recorded results
    again = {r.insight_id: r.insight_summary for r in
             insights.generate_insights(payloads, dt.datetime(2024, 1, 1), must_not_run, calls_dir=calls).collect()}
    assert again == first and all(v is not None for v in again.values())

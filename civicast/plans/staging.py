"""Staging: cleaned requests, the US holiday calendar, the ZIP census.

Each is SQL text over named relations, which a view stores as it is; the
functions run the same text on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicast.functions.codes import bucket_code, canonical_code, category_slug, hours_between

CLEAN_COLUMNS = {
    "agency_code": canonical_code("agency"),
    "agency_group_code": bucket_code("agency"),
    "complaint_type_normalized": category_slug(canonical_code("agency"), "complaint_type"),
    "hours_to_close": hours_between("created_date", "closed_date"),
}
CLEAN_SERVICE_REQUESTS = "SELECT *, " + ", ".join(f"{sql} AS {name}" for name, sql in CLEAN_COLUMNS.items()) + " FROM {requests}"

US_HOLIDAYS = """
SELECT region, holiday_name, primary_date, preholiday_days, postholiday_days FROM (
    SELECT *, row_number() OVER (PARTITION BY primary_date ORDER BY
        preholiday_days DESC NULLS LAST, holiday_name ASC NULLS LAST, postholiday_days ASC NULLS LAST) AS choice
    FROM {holidays} WHERE region = 'US')
WHERE choice = 1"""

ZIP_CENSUS = "SELECT * FROM {zips}"


def clean_service_requests(requests: DataFrame) -> DataFrame:
    """Every request row with four derived columns, all input columns kept.

    agency_code: canonical agency; agency_group_code: small agencies folded
    into OTHER (from the raw value); complaint_type_normalized: agency-prefixed
    complaint slug; hours_to_close: whole hours from open to close."""
    return requests.withColumns({name: F.expr(sql) for name, sql in CLEAN_COLUMNS.items()})


def us_holidays(holidays: DataFrame) -> DataFrame:
    """One US holiday per date (exact match of the region): the longest lead-in
    period wins, then the smallest name, then the shortest follow-up period."""
    return holidays.sparkSession.sql(US_HOLIDAYS, holidays=holidays)

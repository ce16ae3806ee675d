"""Expressions that clean the raw request columns.

Those that views use are SQL text, so that views and DataFrames share them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# LIKE pattern matching both spellings of the mayor's special enforcement office.
SPECIAL_ENFORCEMENT_PATTERN = "M%S OFFICE OF SPECIAL ENFORCEMENT"

# Canonical codes: (rule, code). The LIKE pattern becomes MOSE, the 3-1-1
# helpline becomes HELPLINE; the first matching rule wins.
AGENCY_CODE_RULES = (
    ("like", SPECIAL_ENFORCEMENT_PATTERN, "MOSE"),
    ("equals", "3-1-1", "HELPLINE"),
)

# Raw agency values folded into the OTHER group (besides the LIKE pattern).
OTHER_GROUP_AGENCIES = (
    "3-1-1", "DCAS", "ACS", "TAX", "DVS", "DCP", "DORIS", "FDNY", "TAT", "COIB", "CEO", "MOC", "OMB",
)


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def canonical_code(code: str, rules=AGENCY_CODE_RULES) -> str:
    """SQL that maps a raw code through ordered (kind, value, code) rules.

    Unmatched values and NULL pass through unchanged. Matching is exact and case-sensitive."""
    operators = {"like": "LIKE", "equals": "="}
    cases = " ".join(f"WHEN {code} {operators[kind]} {_text(value)} THEN {_text(new)}" for kind, value, new in rules)
    return f"CASE {cases} ELSE {code} END"


def bucket_code(code: str, patterns=(SPECIAL_ENFORCEMENT_PATTERN,),
                members=OTHER_GROUP_AGENCIES, bucket: str = "OTHER") -> str:
    """SQL that folds values matching any LIKE pattern or listed value into one bucket."""
    rules = [*(("like", p, bucket) for p in patterns), *(("equals", m, bucket) for m in members)]
    return canonical_code(code, rules)


def category_slug(prefix: str, text: str) -> str:
    """SQL for `prefix-text` in lower case: the text keeps only ASCII letters, digits and
    spaces, each space becoming '-'. NULL when either part is NULL."""
    return f"concat(lower({prefix}), '-', replace(regexp_replace(lower({text}), '[^a-zA-Z0-9 ]', ''), ' ', '-'))"


def hours_between(start: str, end: str) -> str:
    """SQL for whole hours from start to end, truncated toward zero; NULL if either is NULL.

    Elapsed time counts, so clock changes of the session's zone make no difference."""
    return f"(unix_micros(CAST({end} AS timestamp)) - unix_micros(CAST({start} AS timestamp))) div 3600000000"


def trim_space(col: Column) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(col, r"^[\s\p{Z}]+|[\s\p{Z}]+\z", "")


def zip5(col: Column) -> Column:
    """Five-digit ZIP from a typed value: trimmed, ZIP+4 cut to five digits.
    NULL unless the result is five ASCII digits other than 00000."""
    trimmed = trim_space(col)
    cut = F.when(trimmed.rlike(r"^[0-9]{5}-[0-9]{4}\z"), F.substring(trimmed, 1, 5)).otherwise(trimmed)
    return F.when(cut.rlike(r"^[0-9]{5}\z") & (cut != F.lit("00000")), cut)

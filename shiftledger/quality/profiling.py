"""Data profiling for flat records. Profiling never modifies records or blocks a load.

Every check returns rows of ``check_name``, ``column_name``, ``n``, ``date_value`` and ``passed``,
which is null for informational checks. Columns, keys and bounds are configurable, with defaults
for shift records.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import explode_rows, null_to_zero
from shiftledger.functions.dates import parse_iso_date
from shiftledger.functions.text import quoted
from shiftledger.operators.frames import union
from shiftledger.operators.joins import with_group_aggregates
from shiftledger.operators.ordering import number_rows
from shiftledger.rules import NO_DOWNTIME, PLAUSIBLE_RANGES
from shiftledger.schema import BUSINESS_KEY

WHOLE_TABLE = "*"
LABEL_COLUMNS = ("shift_name", "downtime_reason")
CATEGORY_COLUMNS = ("machine_id", *LABEL_COLUMNS)

# Checks that pass only when their count is zero.
_VIOLATION_CHECKS = ("nulls", "duplicates", "out_of_range")

Bounds = Mapping[str, tuple[float, float]]


@dataclass(frozen=True, eq=False)
class Check:
    """Definition of one report row. ``count`` or ``date`` is an aggregate over the whole table."""

    name: str
    column: str
    count: Column | None = None
    date: Column | None = None


def profile_report(
    records: DataFrame,
    keys: Sequence[str] = BUSINESS_KEY,
    bounds: Bounds = PLAUSIBLE_RANGES,
) -> DataFrame:
    """Combine all checks into one report. Checks that need no shuffle share a single scan."""
    single_scan_checks = [
        *_shape_checks(records),
        *_null_checks(records),
        *_date_range_checks("prod_date"),
        *_range_checks(bounds),
        _sentinel_check("downtime_reason", NO_DOWNTIME),
    ]
    shuffle_reports = [profile_duplicates(records, keys), profile_cardinality(records)]
    return union([_evaluate_checks(records, single_scan_checks), *shuffle_reports])


def profile_shape(records: DataFrame) -> DataFrame:
    """Count rows and columns."""
    return _evaluate_checks(records, _shape_checks(records))


def profile_nulls(records: DataFrame) -> DataFrame:
    """Count missing values (null or NaN) per column and in total."""
    return _evaluate_checks(records, _null_checks(records))


def profile_duplicates(
    records: DataFrame, keys: Sequence[str] = BUSINESS_KEY
) -> DataFrame:
    """Count duplicate rows, excluding the first row per key. Null keys are treated as equal."""
    per_key = records.groupBy(*map(quoted, keys)).agg(
        (F.count("*") - 1).alias("_surplus")
    )
    return _evaluate_checks(
        per_key, [Check("duplicates", WHOLE_TABLE, null_to_zero(F.sum("_surplus")))]
    )


def profile_date_range(records: DataFrame, column: str = "prod_date") -> DataFrame:
    """Report the min and max date, parsing first so malformed strings cannot affect the result."""
    return _evaluate_checks(records, _date_range_checks(column))


def profile_cardinality(
    records: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Report the exact number of distinct non-null values in each column."""
    checks = (
        Check("distinct", column, F.count_distinct(quoted(column)))
        for column in columns
    )
    return _evaluate_checks(records, checks)


def profile_ranges(records: DataFrame, bounds: Bounds = PLAUSIBLE_RANGES) -> DataFrame:
    """Count rows outside each column's inclusive bounds. Nulls are left to ``profile_nulls``."""
    return _evaluate_checks(records, _range_checks(bounds))


def profile_sentinel(
    records: DataFrame, column: str = "downtime_reason", value: str = NO_DOWNTIME
) -> DataFrame:
    """Count rows that hold a sentinel value. The check name is derived from the value."""
    return _evaluate_checks(records, [_sentinel_check(column, value)])


def profile_distinct_values(
    records: DataFrame,
    columns: Sequence[str] = LABEL_COLUMNS,
    order_by: str = "record_id",
) -> DataFrame:
    """Return value counts per column, including null. ``place`` ranks them by first occurrence."""
    value_counts = (
        records.unpivot(order_by, list(map(quoted, columns)), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.min(order_by).alias("first_record_id"), F.count("*").alias("n"))
    )
    # Free text in a label column can make its cardinality as high as the row count.
    numbered = number_rows(value_counts, ["column_name", "first_record_id"], "position")
    with_offsets = with_group_aggregates(
        numbered, ["column_name"], before_column=F.min("position") - 1
    )
    rank = (F.col("position") - F.col("before_column")).alias("place")
    return with_offsets.select("column_name", rank, "value", "first_record_id", "n")


def with_passed(report: DataFrame) -> DataFrame:
    """Add ``passed``: whether the violation count is zero, or null for informational checks."""
    is_violation_check = F.col("check_name").isin(*_VIOLATION_CHECKS)
    return report.withColumn("passed", F.when(is_violation_check, F.col("n") == 0))


def _shape_checks(records: DataFrame) -> list[Check]:
    return [
        Check("rows", WHOLE_TABLE, F.count("*")),
        Check("columns", WHOLE_TABLE, F.lit(len(records.columns))),
    ]


def _null_checks(records: DataFrame) -> list[Check]:
    counts = {}
    for column, sql_type in records.dtypes:
        is_missing = F.isnull(quoted(column))
        if sql_type in ("float", "double"):
            is_missing |= F.isnan(quoted(column))
        counts[column] = F.count_if(is_missing)
    counts[WHOLE_TABLE] = sum(counts.values())
    return [Check("nulls", column, count) for column, count in counts.items()]


def _date_range_checks(column: str) -> list[Check]:
    date = parse_iso_date(quoted(column))
    return [
        Check("min_date", column, date=F.min(date)),
        Check("max_date", column, date=F.max(date)),
    ]


def _range_checks(bounds: Bounds) -> list[Check]:
    return [
        Check(
            "out_of_range",
            column,
            F.count_if(~F.col(quoted(column)).between(low, high)),
        )
        for column, (low, high) in bounds.items()
    ]


def _sentinel_check(column: str, value: str) -> Check:
    name = "_".join(value.lower().split())
    return Check(name, column, F.count_if(F.col(quoted(column)) == value))


def _evaluate_checks(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    null_bigint = F.lit(None).cast("bigint")
    null_date = F.lit(None).cast("date")
    findings = explode_rows(
        {
            "check_name": F.lit(check.name),
            "column_name": F.lit(check.column),
            "n": null_bigint if check.count is None else check.count,
            "date_value": null_date if check.date is None else check.date,
        }
        for check in checks
    )
    return with_passed(df.select(findings))

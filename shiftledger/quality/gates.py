"""Pre-load data quality checks that validate incoming records before anything is written."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shiftledger.functions.columns import any_of, explode_rows, null_to_zero
from shiftledger.functions.text import quoted
from shiftledger.keys import KEY_SOURCES, resolve_labels
from shiftledger.operators.frames import create_constant_df, few_rows, union
from shiftledger.rules import NO_DOWNTIME
from shiftledger.schema import CORE_FIELDS, RECORD_TEXT_LIMITS


class CheckFailed(RuntimeError):
    """Raised when a report contains failed checks. ``failures`` holds the failed rows."""

    def __init__(self, subject: str, failures: list[Row]):
        super().__init__(
            f"{subject}: " + "; ".join(str(row.asDict()) for row in failures)
        )
        self.failures = failures


def require_passed(report: DataFrame, subject: str) -> list[Row]:
    """Collect and return all report rows, raising ``CheckFailed`` if any check failed."""
    rows = few_rows(report)
    failures = [row for row in rows if row.passed is False]
    if failures:
        raise CheckFailed(subject, failures)
    return rows


def check_foreign_key_nulls(
    records: DataFrame,
    shifts: DataFrame,
    reasons: DataFrame,
    order_by: str = "record_id",
) -> DataFrame:
    """Count the unresolved records for each foreign key and report the first failing record."""
    key_checks = [
        {
            "foreign_key": F.lit(key),
            "value": F.col(source),
            "failed": F.isnull(resolved),
        }
        for key, (source, resolved) in KEY_SOURCES.items()
    ]
    failures = (
        resolve_labels(records, shifts, reasons)
        .filter(any_of(check["failed"] for check in key_checks))
        .select(order_by, explode_rows(key_checks))
        .filter("failed")
        .groupBy("foreign_key", "value")
        .agg(F.count("*").alias("records"), F.min(order_by).alias("first_record_id"))
    )
    all_keys = create_constant_df(
        records.sparkSession, "foreign_key STRING", zip(KEY_SOURCES)
    )
    return (
        union([failures, all_keys])
        .groupBy("foreign_key")
        .agg(
            null_to_zero(F.sum("records")).alias("unresolved"),
            null_to_zero(F.sum(F.when(F.isnull("value"), F.col("records")))).alias(
                "null_inputs"
            ),
            F.count("value").alias("distinct_values"),
            F.min("first_record_id").alias("first_record_id"),
        )
        .withColumn("passed", F.col("unresolved") == 0)
    )


def check_column_contract(
    df: DataFrame,
    required_columns: Iterable[str] = tuple(CORE_FIELDS),
    max_lengths: Mapping[str, int] = RECORD_TEXT_LIMITS,
) -> DataFrame:
    """Count nulls and values exceeding the maximum length in each required column."""
    null_int = F.lit(None).cast("int")
    zero = F.lit(0).cast("bigint")

    def build_metrics(name: str) -> dict[str, Column]:
        metrics = {
            "column_name": F.lit(name),
            "null_rows": F.count_if(F.isnull(quoted(name))),
        }
        if name not in max_lengths:
            return dict(
                metrics, max_length=null_int, too_long_rows=zero, longest=null_int
            )
        length = F.length(quoted(name))
        limit = F.lit(max_lengths[name])
        too_long_count = F.count_if(length > limit)
        return dict(
            metrics,
            max_length=limit,
            too_long_rows=too_long_count,
            longest=F.max(length),
        )

    report = df.select(explode_rows(map(build_metrics, required_columns)))
    return report.withColumn("passed", F.col("null_rows") + F.col("too_long_rows") == 0)


def check_measure_identities(
    records: DataFrame, order_by: str = "record_id"
) -> DataFrame:
    """Check that time and unit totals balance and ``NO_DOWNTIME`` shifts have zero downtime."""
    # Cast to bigint to avoid integer overflow.
    expected_run_time = F.col("planned_time_min").cast("bigint") - F.col("downtime_min")
    expected_output = F.col("good_units").cast("bigint") + F.col("defective_units")
    # Rule name -> (filter for applicable records, condition they must satisfy).
    rules = {
        "time_balance": (F.lit(True), F.col("run_time_min") == expected_run_time),
        "unit_balance": (F.lit(True), F.col("actual_output_units") == expected_output),
        "no_downtime_zero": (
            F.col("downtime_reason") == NO_DOWNTIME,
            F.col("downtime_min") == 0,
        ),
    }
    findings = explode_rows(
        {
            "rule_name": F.lit(name),
            "checked": F.count_if(applies & is_valid.isNotNull()),
            "skipped": F.count_if(applies & is_valid.isNull()),
            "violations": F.count_if(applies & ~is_valid),
            "first_record_id": F.min(F.when(applies & ~is_valid, F.col(order_by))),
        }
        for name, (applies, is_valid) in rules.items()
    )
    return records.select(findings).withColumn("passed", F.col("violations") == 0)

"""Post-load integrity checks for the star schema, since Parquet tables do not enforce keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shiftledger.analytics.schedule import ShiftSchedule
from shiftledger.functions.columns import (
    all_present,
    any_of,
    explode_rows,
    alias_columns,
    null_to_zero,
)
from shiftledger.functions.records import within_length_limits
from shiftledger.operators.balancing import rebalance
from shiftledger.operators.concurrency import run_concurrently
from shiftledger.operators.frames import create_constant_df, few_rows, union
from shiftledger.operators.joins import broadcast_if_small, lookup_join
from shiftledger.rules import REASONS, SHIFTS
from shiftledger.schema import (
    DATE,
    DIMENSIONS,
    FACT,
    MACHINE,
    REASON,
    SHIFT,
    STAR_TABLES,
    Table,
)
from shiftledger.star import Star

# Expected row counts by table name. Tables without one are reported but not validated.
Expectations = Mapping[str, int | Column | None]

VIOLATION_COLUMNS = ("null_rows", "too_long_rows", "surplus_rows", "orphan_rows")

_KEY_BUCKETS = 4096

# (check name, table, actual value, expected value)
_Finding = tuple[str, Table, Column, int | Column | None]


def count_table_rows(star: Star, tables: Iterable[Table] = STAR_TABLES) -> DataFrame:
    """Return the row count of each table."""
    return union(
        star[table].select(_table_name_column(table), F.count("*").alias("row_count"))
        for table in tables
    )


def scheduled_row_counts(star: Star) -> Expectations:
    """Return the expected row counts, assuming one fact row per machine and scheduled shift.

    Uses the plant's fixed weekly schedule rather than the shift table being validated.
    """
    schedule = ShiftSchedule(
        create_constant_df(star.dates.sparkSession, SHIFT.read_schema, SHIFTS)
    )
    shift_count = schedule.slots_between(F.min("full_date"), F.max("full_date"))
    return {
        SHIFT.name: len(SHIFTS),
        REASON.name: len(REASONS),
        MACHINE.name: F.col("fact_machines"),
        FACT.name: _row_count_subquery(star, MACHINE)
        * star.dates.select(null_to_zero(shift_count)).scalar(),
    }


def check_row_counts(star: Star, expected: Expectations) -> DataFrame:
    """Compare each table's row count with the expected count."""
    return _build_report(star, _row_count_findings(star, expected))


def check_orphans(star: Star) -> DataFrame:
    """Count orphaned fact rows for each dimension in a single pass over the fact table."""
    return _build_report(star, _orphan_findings())


def with_orphan_flag(star: Star) -> DataFrame:
    """Return the facts with ``is_orphan``, true if any foreign key is missing from its dimension."""
    is_orphan = any_of(map(_is_missing_from, DIMENSIONS)).alias("is_orphan")
    return _join_dimension_keys(star, DIMENSIONS).select(*FACT.columns, is_orphan)


def check_primary_keys(star: Star, tables: Iterable[Table] = STAR_TABLES) -> DataFrame:
    """Check each table's primary and natural keys for duplicates."""
    duplicate_count = null_to_zero(F.sum("count")) - F.count("*")
    metrics = [
        null_to_zero(F.sum("count")).alias("row_count"),
        F.count_if(F.col("count") > 1).alias("repeated_keys"),
        duplicate_count.alias("surplus_rows"),
        null_to_zero(F.max("count")).alias("most_copies"),
        (duplicate_count == 0).alias("passed"),
    ]

    def check_uniqueness(table: Table, kind: str, *key_columns: str) -> DataFrame:
        per_key = star[table].groupBy(*key_columns).count()
        return per_key.select(
            _table_name_column(table), F.lit(kind).alias("key_kind"), *metrics
        )

    return union(
        check_uniqueness(table, kind, *key_columns)
        for table in tables
        for kind, key_columns in (
            ("primary", [table.primary_key]),
            ("natural", table.natural_key),
        )
    )


def run_load_checks(star: Star, expected: Expectations) -> DataFrame:
    """Check row counts and referential integrity in a single pass over the fact table."""
    return _build_report(star, _row_count_findings(star, expected) + _orphan_findings())


def validation_report(star: Star, expected: Expectations) -> DataFrame:
    """Report all row count, orphan, uniqueness and column constraint checks, plus a summary row."""
    key_report = _evaluate_findings(
        check_primary_keys(star), F.concat("key_kind", F.lit("_key")), "surplus_rows"
    )
    invalid_counts = {
        table: star[table].select(_count_invalid_values(table)).scalar()
        for table in DIMENSIONS
    }
    invalid_counts[FACT] = F.col("bad_values")
    column_findings = [
        ("column_declarations", table, count, 0)
        for table, count in invalid_counts.items()
    ]
    findings = (
        _row_count_findings(star, expected) + _orphan_findings() + column_findings
    )
    return with_summary_row(union([_build_report(star, findings), key_report]))


def count_constraint_violations(star: Star) -> list[Row]:
    """Return each table's ``row_count`` and constraint violation counts (``VIOLATION_COLUMNS``)."""

    def aggregate_counts(table: Table) -> DataFrame:
        counts = {
            "row_count": F.count("*"),
            "null_rows": F.count_if(~all_present(table.columns)),
            "too_long_rows": F.count_if(~within_length_limits(table.text_limits)),
        }
        return star[table].select(_table_name_column(table), *alias_columns(counts))

    totals, key_counts, (orphan_count,) = run_concurrently(
        star.facts.sparkSession,
        lambda: few_rows(union(map(aggregate_counts, STAR_TABLES))),
        lambda: dict(few_rows(_count_distinct_keys(star))),
        lambda: _aggregate_fact_counts(star).select("orphan_rows").first(),
    )
    stats = {
        row.table_name: (*row, row.row_count - key_counts.get(row.table_name, 0))
        for row in totals
    }
    make_row = Row("table_name", "row_count", *VIOLATION_COLUMNS)
    return [
        make_row(*stats[table.name], orphan_count if table is FACT else 0)
        for table in STAR_TABLES
    ]


def with_summary_row(report: DataFrame) -> DataFrame:
    """Add a summary row counting failed checks. Grouping sets avoid running the checks twice."""
    group_keys = ("check_name", "table_name")
    is_summary = F.grouping_id() != 0
    failed_count = F.count_if(~F.col("passed"))
    with_total = report.groupingSets([group_keys, ()], *group_keys).agg(
        F.when(is_summary, failed_count).otherwise(F.max("actual")).alias("found"),
        F.when(is_summary, 0).otherwise(F.max("expected")).alias("wanted"),
    )
    labelled = with_total.fillna({"check_name": "verdict", "table_name": "*"})
    return _evaluate_findings(labelled, F.col("check_name"), "found", F.col("wanted"))


def _count_distinct_keys(star: Star) -> DataFrame:
    """Return the exact distinct primary key count per non-empty table, counting null as a key.

    Each key maps to one bit in a 64-bit bitmap, so adjacent keys share an aggregation group.
    """
    key = F.col("key")
    keys = union(
        star[table].select(
            _table_name_column(table),
            F.col(table.primary_key).cast("bigint").alias("key"),
        )
        for table in STAR_TABLES
    )
    rebalanced = rebalance(
        keys, F.pmod(F.hash(F.shiftright(key, 6)), F.lit(_KEY_BUCKETS))
    )
    bitmaps = rebalanced.groupBy("table_name", F.shiftright(key, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(key & 63))")).alias("bits")
    )
    return bitmaps.groupBy("table_name").agg(
        F.sum(F.coalesce(F.bit_count("bits"), F.lit(1)))
    )


def _row_count_findings(star: Star, expected: Expectations) -> list[_Finding]:
    counts = {
        **{table: _row_count_subquery(star, table) for table in DIMENSIONS},
        FACT: F.col("facts"),
    }
    return [
        ("row_count", table, count, expected.get(table.name))
        for table, count in counts.items()
    ]


def _orphan_findings() -> list[_Finding]:
    return [
        ("orphans", table, F.col(f"not_in_{table.name}"), 0) for table in DIMENSIONS
    ]


def _build_report(star: Star, findings: Iterable[_Finding]) -> DataFrame:
    """Build a report from findings, which may reference columns of ``_aggregate_fact_counts``."""
    rows = explode_rows(
        {
            "check_name": F.lit(check_name),
            "table_name": F.lit(table.name),
            "actual": actual,
            "expected": F.lit(expected).cast("bigint"),
        }
        for check_name, table, actual, expected in findings
    )
    findings_df = _aggregate_fact_counts(star).select(rows)
    return _evaluate_findings(
        findings_df, F.col("check_name"), "actual", F.col("expected")
    )


def _aggregate_fact_counts(star: Star) -> DataFrame:
    """Return one row of fact counts, pre-aggregating by machine before joining that dimension."""
    small_dims = (SHIFT, REASON, DATE)
    counts = {
        "facts": F.count("*"),
        "bad_values": _count_invalid_values(FACT),
        **{
            f"not_in_{table.name}": F.count_if(_is_missing_from(table))
            for table in small_dims
        },
        "orphan_rows": F.count_if(any_of(map(_is_missing_from, small_dims))),
    }
    per_machine = (
        _join_dimension_keys(star, small_dims)
        .groupBy("machine_sk")
        .agg(*alias_columns(counts))
        .join(
            broadcast_if_small(_get_dimension_keys(star, MACHINE)), "machine_sk", "left"
        )
    )
    machine_orphan_count = F.when(_is_missing_from(MACHINE), F.col("facts"))
    count_exprs = {
        **{name: F.col(name) for name in counts},
        f"not_in_{MACHINE.name}": machine_orphan_count,
        "orphan_rows": F.coalesce(machine_orphan_count, "orphan_rows"),
    }
    totals = (
        null_to_zero(F.sum(expr)).alias(name) for name, expr in count_exprs.items()
    )
    return per_machine.agg(*totals, F.count("machine_sk").alias("fact_machines"))


def _join_dimension_keys(star: Star, dimensions: Iterable[Table]) -> DataFrame:
    facts = star.facts
    for dimension in dimensions:
        facts = lookup_join(
            facts, _get_dimension_keys(star, dimension), [dimension.primary_key]
        )
    return facts


def _get_dimension_keys(star: Star, dimension: Table) -> DataFrame:
    keys = star[dimension].select(dimension.primary_key).distinct()
    return keys.withColumn(f"in_{dimension.name}", F.lit(True))


def _is_missing_from(dimension: Table) -> Column:
    return F.isnull(f"in_{dimension.name}")


def _count_invalid_values(table: Table) -> Column:
    """Count values that are null or exceed their column's maximum length."""
    too_long = (F.length(name) > limit for name, limit in table.text_limits.items())
    return sum(map(F.count_if, [*map(F.isnull, table.columns), *too_long]))


def _row_count_subquery(star: Star, table: Table) -> Column:
    return star[table].select(F.count("*")).scalar()


def _table_name_column(table: Table) -> Column:
    return F.lit(table.name).alias("table_name")


def _evaluate_findings(
    findings: DataFrame, check_name: Column, actual: str, expected: Column | int = 0
) -> DataFrame:
    """Convert per-table findings to pass/fail report rows. A null expected value always passes."""
    expected_value = F.lit(expected).cast("bigint")
    return findings.select(
        check_name.alias("check_name"),
        "table_name",
        F.col(actual).alias("actual"),
        expected_value.alias("expected"),
        (expected_value.isNull() | (F.col(actual) == expected_value)).alias("passed"),
    )

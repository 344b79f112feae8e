"""Summary table by machine and month. It stores only sums, from which ratios can be derived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.analytics.totals import measure_totals, roll_up
from shiftledger.functions.columns import all_present
from shiftledger.functions.dates import month_key, parse_iso_date
from shiftledger.operators.dedup import latest_per_key
from shiftledger.operators.frames import union
from shiftledger.operators.joins import broadcast_if_small, lookup_join
from shiftledger.operators.pruning import filter_by_dates
from shiftledger.operators.staging import materialize
from shiftledger.schema import FACT, SHIFT, Partition, Table
from shiftledger.sources.namespace import Namespace
from shiftledger.star import Star, filter_facts_by_date

_MACHINE_SHIFT_KEY = ["machine_id", "full_date", "shift_sk"]
_GRAIN = ["machine_id", "year_num", "month_num"]
_MEASURES = ["planned_time_min", "run_time_min", "good_units"]
_SUM_COLUMNS = ["facts", *_MEASURES]

SUMMARY = Table(
    "machine_month_summary",
    {
        "machine_id": "STRING",
        "year_num": "INT",
        "month_num": "INT",
        **dict.fromkeys(_SUM_COLUMNS, "BIGINT"),
    },
    partitions=(Partition("month_key", "BIGINT", "year_num * 100L + month_num"),),
)

# The latest record per machine shift that is included in the summary but not in the fact table.
APPLIED_RECORDS = Table(
    "machine_month_summary_records",
    {
        "record_id": "BIGINT",
        "machine_id": "STRING",
        "full_date": "DATE",
        "shift_sk": "BIGINT",
        **dict.fromkeys(_MEASURES, "INT"),
    },
    partitions=(
        Partition("month_key", "BIGINT", "year(full_date) * 100L + month(full_date)"),
    ),
)


def write_summary(namespace: Namespace, star: Star) -> None:
    """Rebuild the summary from all facts that match the machine, date and shift dimensions."""
    for table in (APPLIED_RECORDS, SUMMARY):
        namespace.declare(table)
        namespace.forget_rewrite(table)
    namespace.truncate(APPLIED_RECORDS)
    namespace.truncate_reload(SUMMARY, measure_totals(star, _GRAIN, matching=[SHIFT]))


def refresh_summary(
    namespace: Namespace, star: Star, records_df: DataFrame
) -> DataFrame:
    """Apply new and corrected records, rewriting only the affected month partitions.

    Those months are recomputed from the star schema and all records applied so far, so refreshes
    are idempotent and order-independent. Returns the full summary with each row's change type
    and previous good units.
    """
    for table in (APPLIED_RECORDS, SUMMARY):
        namespace.declare(table)
        namespace.finish_rewrite(table)
    incoming_df = _get_valid_records(records_df, star.shifts)
    months_df = materialize(
        incoming_df.select(month_key().cast("bigint").alias("month_key")).distinct()
    )
    applied_df = filter_by_dates(namespace.read(APPLIED_RECORDS.name), months_df).drop(
        "month_key"
    )
    latest_df = latest_per_key(
        union([applied_df, incoming_df]), _MACHINE_SHIFT_KEY, "record_id"
    )
    latest_df = namespace.rewrite(APPLIED_RECORDS, latest_df)

    sums = F.struct(*_SUM_COLUMNS)
    previous_df = filter_by_dates(namespace.read(SUMMARY.name), months_df).select(
        *_GRAIN, sums.alias("before")
    )
    change_type = (
        F.when(F.isnull("before"), "new")
        .when(F.col("before") == sums, "unchanged")
        .otherwise("restated")
    )
    changes_df = (
        _recompute_monthly_summary(star, latest_df, months_df)
        .join(previous_df, _GRAIN, "left")
        .withColumn("previous_good_units", F.col("before.good_units"))
        .withColumn("change_type", change_type)
    )
    rewritten_df = namespace.rewrite(SUMMARY, changes_df.drop("before"))
    unaffected_df = (
        namespace.read(SUMMARY.name)
        .join(broadcast_if_small(months_df), "month_key", "left_anti")
        .withColumn("previous_good_units", F.col("good_units"))
        .withColumn("change_type", F.lit("unchanged"))
    )
    return union([rewritten_df, unaffected_df.drop("month_key")])


def _get_valid_records(records_df: DataFrame, shifts_df: DataFrame) -> DataFrame:
    return (
        lookup_join(records_df, shifts_df, ["shift_name"], "inner")
        .withColumn("full_date", parse_iso_date())
        .select(*APPLIED_RECORDS.columns)
        .filter(all_present(APPLIED_RECORDS.columns))
    )


def _recompute_monthly_summary(
    star: Star, latest_df: DataFrame, months_df: DataFrame
) -> DataFrame:
    """Aggregate the given months. The latest records override facts for the same machine shift."""
    in_month = month_key() == F.col("month_key")
    dates_df = star.dates.join(broadcast_if_small(months_df), in_month, "left_semi")
    shift_totals_df = measure_totals(
        star.replacing(FACT, filter_facts_by_date(star, dates_df)),
        _MACHINE_SHIFT_KEY,
        [SHIFT],
    )
    # Only records whose date exists in the date dimension can replace a fact.
    corrections_df = lookup_join(
        latest_df.select(*_MACHINE_SHIFT_KEY), star.dates, ["full_date"], "left_semi"
    )
    uncorrected_df = shift_totals_df.select(*_MACHINE_SHIFT_KEY, *_SUM_COLUMNS).join(
        broadcast_if_small(corrections_df), _MACHINE_SHIFT_KEY, "left_anti"
    )
    current_df = union(
        [uncorrected_df, latest_df.withColumn("facts", F.lit(1))]
    ).withColumns({"year_num": F.year("full_date"), "month_num": F.month("full_date")})
    return roll_up(current_df, _GRAIN)

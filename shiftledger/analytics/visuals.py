"""Datasets for the dashboard visuals.

Each function takes totals from ``measure_totals`` at its own grain or any finer one and rolls them
up, so the visuals on a page can share one fact table scan. The unpartitioned windows in this module
contain only one row per reason or per month.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.analytics.shifts import best_and_worst
from shiftledger.functions import measures
from shiftledger.functions.columns import alias_columns
from shiftledger.functions.dates import year_month
from shiftledger.operators.joins import lookup_join
from shiftledger.operators.ordering import number_rows
from shiftledger.rules import WORLD_CLASS_OEE


def plant_kpis(totals: DataFrame) -> DataFrame:
    """Compute plant OEE, its components and its world-class gap; empty if there are no facts."""
    kpis_df = _aggregate_plant_kpis(
        totals, _oee(), *alias_columns(measures.oee_components())
    )
    return kpis_df.withColumn("gap_points", measures.world_class_gap(F.col("oee_pct")))


def machine_ranking(totals: DataFrame) -> DataFrame:
    """Rank machines by descending OEE and add their red/yellow/green band."""
    machines_df = totals.groupBy("machine_id").agg(_oee())
    sort_keys = [
        measures.round_for_comparison("oee_pct").desc_nulls_last(),
        "machine_id",
    ]
    return number_rows(machines_df, sort_keys, "place").withColumn(
        "band", measures.oee_band()
    )


def downtime_reason_share(totals: DataFrame) -> DataFrame:
    """Compute each reason's percentage of downtime, excluding downtime with no reason."""
    minutes = F.sum("downtime_min")
    share_pct = measures.percent(minutes, F.sum(minutes).over(Window.partitionBy()))
    return (
        totals.filter(measures.is_stop())
        .groupBy("reason_name")
        .agg(share_pct.alias("share_pct"))
    )


def monthly_oee_trend(totals: DataFrame) -> DataFrame:
    """Return the plant's monthly OEE with the target."""
    return _with_month_label(totals.groupBy("month_start").agg(_oee(), _target()))


def machine_slice(
    df: DataFrame, machines: Iterable[str] | DataFrame | None
) -> DataFrame:
    """Filter to the given ``machine_id`` values. None or an empty list keeps all rows."""
    if isinstance(machines, DataFrame):
        ids_df = machines.select("machine_id").distinct()
        return lookup_join(df, ids_df, ["machine_id"], "left_semi")
    machine_ids = list(machines or ())
    return df.filter(F.col("machine_id").isin(machine_ids)) if machine_ids else df


def machine_components(totals: DataFrame) -> DataFrame:
    """Return each machine's availability, performance and quality in long format."""
    components_df = totals.groupBy("machine_id").agg(
        measures.availability_pct().alias("availability"),
        measures.performance_pct().alias("performance"),
        measures.quality_pct().alias("quality"),
    )
    return components_df.unpivot("machine_id", None, "component", "value_pct")


def machine_shift_oee(totals: DataFrame) -> DataFrame:
    """Compute OEE per machine and shift."""
    return totals.groupBy("machine_id", "shift_name").agg(_oee())


def machine_downtime_reasons(totals: DataFrame) -> DataFrame:
    """Compute downtime hours per machine and recorded reason."""
    return (
        totals.filter(measures.is_stop())
        .groupBy("machine_id", "reason_name")
        .agg(_hours())
    )


def machine_monthly_trend(totals: DataFrame) -> DataFrame:
    """Return each machine's monthly OEE with the target."""
    return _with_month_label(
        totals.groupBy("machine_id", "month_start").agg(_oee(), _target())
    )


def shift_gap_kpis(totals: DataFrame) -> DataFrame:
    """Return the best and worst shifts and their OEE gap; empty if no shift has an OEE."""
    shifts_df = totals.groupBy("shift_sk", "shift_name").agg(_oee())
    best, worst = best_and_worst("shift_name", tie_break="shift_sk")
    kpis_df = shifts_df.agg(
        best["shift_name"].alias("best_shift"),
        best["oee_pct"].alias("best_oee_pct"),
        worst["shift_name"].alias("worst_shift"),
        worst["oee_pct"].alias("worst_oee_pct"),
        (best["oee_pct"] - worst["oee_pct"]).alias("gap_points"),
    )
    return kpis_df.filter(F.isnotnull("gap_points"))


def oee_by_machine_type(totals: DataFrame) -> DataFrame:
    """Compute OEE per machine type."""
    return totals.groupBy("machine_type").agg(_oee())


def oee_by_weekday(totals: DataFrame) -> DataFrame:
    """Compute OEE per weekday, numbered from Monday."""
    return totals.groupBy("weekday_num", "weekday_name").agg(_oee())


def defect_rate_by_type(totals: DataFrame) -> DataFrame:
    """Compute the defect rate per machine type."""
    return totals.groupBy("machine_type").agg(
        measures.defect_rate_pct().alias("defect_rate_pct")
    )


def monthly_oee_by_shift(totals: DataFrame) -> DataFrame:
    """Compute monthly OEE per shift."""
    return _with_month_label(totals.groupBy("month_start", "shift_name").agg(_oee()))


def downtime_kpis(totals: DataFrame) -> DataFrame:
    """Compute plant downtime hours and the unplanned percentage; empty if there are no facts."""
    return _aggregate_plant_kpis(totals, _hours(), _unplanned())


def downtime_by_reason(totals: DataFrame) -> DataFrame:
    """Rank reasons by descending downtime hours."""
    reasons_df = totals.filter(measures.is_stop()).groupBy("reason_name").agg(_hours())
    rank_window = Window.orderBy(F.desc("downtime_hours"), "reason_name")
    return reasons_df.withColumn("place", F.row_number().over(rank_window))


def monthly_downtime_peak(totals: DataFrame) -> DataFrame:
    """Compute downtime hours per month and flag the peak month, including ties."""
    monthly_df = _with_month_label(totals.groupBy("month_start").agg(_hours()))
    peak_hours = F.max("downtime_hours").over(Window.partitionBy())
    return monthly_df.withColumn("is_peak", F.col("downtime_hours") == peak_hours)


def machine_downtime_table(totals: DataFrame) -> DataFrame:
    """Compute downtime hours, unplanned percentage and breakdown severity per machine."""
    machines_df = totals.groupBy("machine_id").agg(_hours(), _unplanned())
    return machines_df.withColumn("severity", measures.breakdown_severity())


def machine_reason_matrix(totals: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Pivot each machine's downtime hours by reason, with 0 for reasons that did not occur."""
    columns = (
        F.get("hours", index).alias(name)
        for index, name in enumerate(_reason_column_names(reasons))
    )
    return _hours_by_reason(totals, reasons).select("machine_id", *columns)


def machine_reason_hours(totals: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Return ``machine_reason_matrix`` in long format, one row per machine and reason."""
    reason_hours = F.arrays_zip(F.lit(list(reasons)).cast("array<string>"), "hours")
    return _hours_by_reason(totals, reasons).select(
        "machine_id", F.inline(reason_hours).alias("reason_name", "downtime_hours")
    )


def _oee() -> Column:
    return measures.oee_pct().alias("oee_pct")


def _hours() -> Column:
    return measures.downtime_hours().alias("downtime_hours")


def _unplanned() -> Column:
    return measures.unplanned_downtime_pct().alias("unplanned_pct")


def _target() -> Column:
    return F.lit(WORLD_CLASS_OEE).alias("target_pct")


def _with_month_label(monthly_df: DataFrame) -> DataFrame:
    labelled_df = monthly_df.withColumn("month_start", year_month("month_start"))
    return labelled_df.withColumnRenamed("month_start", "year_month")


def _aggregate_plant_kpis(totals: DataFrame, *kpis: Column) -> DataFrame:
    has_facts = (F.count("downtime_min") > 0).alias("has_facts")
    return totals.agg(*kpis, has_facts).filter("has_facts").drop("has_facts")


def _hours_by_reason(totals: DataFrame, reasons: Sequence[str]) -> DataFrame:
    hours = [
        F.sum(measures.downtime_where(F.col("reason_name") == name)) / 60
        for name in reasons
    ]
    return totals.groupBy("machine_id").agg(
        F.array(hours).cast("array<double>").alias("hours")
    )


def _reason_column_names(reasons: Sequence[str]) -> list[str]:
    """Build a sanitized column name for each reason, appending its position on collisions."""
    slugs = [re.sub("[^a-z0-9]", "_", name.lower()) for name in reasons]
    return [
        f"{slug}_hours" if slugs.count(slug) == 1 else f"{slug}_hours_{position}"
        for position, slug in enumerate(slugs, start=1)
    ]

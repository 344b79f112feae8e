"""Breakdown and repair metrics, and the effect of planned maintenance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shiftledger.analytics.totals import machine_day_window, daily_totals
from shiftledger.functions.columns import null_to_zero
from shiftledger.functions.measures import (
    defect_rate_pct,
    is_breakdown,
    is_maintenance,
    percent,
    sum_over,
)
from shiftledger.operators.joins import broadcast_if_small
from shiftledger.schema import REASON
from shiftledger.star import Star, star_join


def daily_machine_events(star: Star) -> DataFrame:
    """Return daily totals per machine with ``broke_down`` and ``was_serviced`` flags."""
    daily = daily_totals(
        star,
        matching=[REASON],
        breakdown_facts=is_breakdown().cast("int"),
        service_facts=is_maintenance().cast("int"),
    )
    return daily.withColumns(
        {
            "broke_down": F.col("breakdown_facts") > 0,
            "was_serviced": F.col("service_facts") > 0,
        }
    )


def preceding_days_window() -> WindowSpec:
    """Return a per-machine window over all days before the current row."""
    return machine_day_window().rowsBetween(Window.unboundedPreceding, -1)


def days_since(event_col: str) -> Column:
    """Return calendar days since the machine's last event before the current day, or null if none."""
    current_day = F.col("day_no")
    return current_day - F.max(F.when(F.col(event_col), current_day)).over(
        preceding_days_window()
    )


def breakdown_reliability(star: Star) -> DataFrame:
    """Compute MTBF, MTTR, median repair time and reactive maintenance share per machine.

    Only stops with a positive duration are counted. The median is exact but computed from a
    histogram of repair durations, so memory use stays low regardless of the number of repairs.
    """
    downtime_min = F.col("downtime_min")
    facts = star_join(star, [REASON]).withColumns(
        {
            "repair_min": F.when(is_breakdown() & (downtime_min > 0), downtime_min),
            "service_min": F.when(is_maintenance() & (downtime_min > 0), downtime_min),
        }
    )
    repair_histogram = facts.groupBy("machine_sk", "repair_min").agg(
        F.count("*").alias("facts"),
        F.count("repair_min").alias("breakdowns"),
        F.count("service_min").alias("services"),
        F.sum("run_time_min").alias("run_min"),
        F.sum("service_min").alias("service_min"),
    )
    breakdown_count = F.sum("breakdowns")
    repair_total = null_to_zero(F.sum(F.col("repair_min") * F.col("facts")))
    machine_metrics = repair_histogram.groupBy("machine_sk").agg(
        breakdown_count.alias("breakdowns"),
        F.sum("services").alias("services"),
        F.try_divide(F.sum("run_min") / 60, breakdown_count).alias("mtbf_hours"),
        F.try_divide(repair_total, breakdown_count).alias("mttr_min"),
        F.percentile("repair_min", 0.5, F.col("facts")).alias("median_repair_min"),
        percent(repair_total, repair_total + null_to_zero(F.sum("service_min"))).alias(
            "reactive_pct"
        ),
    )
    machine_lookup = broadcast_if_small(
        star.machines.select("machine_sk", "machine_id")
    )
    return machine_lookup.join(machine_metrics, "machine_sk").drop("machine_sk")


def maintenance_effect(star: Star, window_days: int = 7) -> DataFrame:
    """Compare breakdown minutes and defect rate before and after each planned maintenance day."""
    sum_before = sum_over(machine_day_window().rangeBetween(-window_days, -1))
    sum_after = sum_over(machine_day_window().rangeBetween(1, window_days))
    comparison = daily_machine_events(star).select(
        "machine_id",
        F.col("full_date").alias("service_date"),
        null_to_zero(sum_before("facts")).alias("facts_before"),
        null_to_zero(sum_after("facts")).alias("facts_after"),
        null_to_zero(sum_before("breakdown_min")).alias("breakdown_min_before"),
        null_to_zero(sum_after("breakdown_min")).alias("breakdown_min_after"),
        defect_rate_pct(sum_before).alias("defect_pct_before"),
        defect_rate_pct(sum_after).alias("defect_pct_after"),
        "was_serviced",
    )
    return comparison.filter("was_serviced").drop("was_serviced")


def breakdown_rate_since_maintenance(star: Star) -> DataFrame:
    """Compute the share of machine-days with a breakdown, by type and days since maintenance."""
    return (
        daily_machine_events(star)
        .withColumn("days_since_service", days_since("was_serviced"))
        .filter(F.isnotnull("days_since_service"))
        .groupBy("machine_type", "days_since_service")
        .agg(
            F.count("*").alias("machine_days"),
            F.count_if("broke_down").alias("breakdown_days"),
        )
        .withColumn("breakdown_pct", percent("breakdown_days", "machine_days"))
    )

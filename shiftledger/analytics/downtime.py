"""Downtime analysis by cause and by machine. Minutes are summed as stored, without adjustment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.analytics.totals import measure_totals, roll_up
from shiftledger.functions.measures import (
    breakdown_severity,
    downtime_hours,
    is_stop,
    downtime_where,
    percent,
    unplanned_downtime_pct,
)
from shiftledger.operators.ordering import with_running_totals
from shiftledger.rules import CRITICAL_UNPLANNED_PCT, HIGH_UNPLANNED_PCT
from shiftledger.schema import REASON
from shiftledger.star import Star

# Maps each reason category to the output column for its downtime minutes.
CATEGORY_COLUMNS = {
    "Unplanned": "unplanned_min",
    "Planned": "planned_stop_min",
    "Supply": "supply_min",
    "External": "external_min",
    "Quality": "quality_min",
    "Labour": "labour_min",
}


def unplanned_by_machine(
    star: Star,
    critical: float = CRITICAL_UNPLANNED_PCT,
    high: float = HIGH_UNPLANNED_PCT,
) -> DataFrame:
    """Sum each machine's downtime by category and assign a severity from its breakdown share."""
    category_exprs = {
        column: downtime_where(F.col("reason_category") == category)
        for category, column in CATEGORY_COLUMNS.items()
    }
    machine_metrics = measure_totals(
        star, ["machine_id"], matching=[REASON], **category_exprs
    ).select(
        "machine_id",
        "machine_name",
        "downtime_min",
        *category_exprs,
        unplanned_downtime_pct(F.col).alias("unplanned_pct"),
    )
    return machine_metrics.withColumn(
        "severity", breakdown_severity("unplanned_pct", critical, high)
    )


def downtime_concentration(star: Star, k: int = 2) -> DataFrame:
    """Rank all machines by downtime, add the cumulative share and flag the top ``k``."""
    ranked = with_running_totals(
        _machine_downtime(star),
        _downtime_sort_order(),
        place=F.lit(1),
        cumulative_min=F.col("downtime_min"),
    )
    return _with_downtime_shares(ranked, all_machines=ranked).withColumn(
        "in_top_k", F.col("place") <= k
    )


def top_downtime_share(star: Star, k: int = 2) -> DataFrame:
    """Return the top ``k`` machines by downtime with their shares, avoiding a global sort."""
    machine_totals = _machine_downtime(star)
    cumulative_window = Window.orderBy(*_downtime_sort_order())
    top_k = machine_totals.orderBy(*_downtime_sort_order()).limit(k)
    ranked = top_k.withColumns(
        {
            "place": F.count("*").over(cumulative_window),
            "cumulative_min": F.sum("downtime_min").over(cumulative_window),
        }
    )
    return _with_downtime_shares(ranked, all_machines=machine_totals)


def controllable_downtime(star: Star) -> DataFrame:
    """Aggregate downtime by reason category and whether the plant can control the cause."""
    reason_totals = star.facts.groupBy("reason_sk").agg(
        F.count("*").alias("facts"), F.sum("downtime_min").alias("downtime_min")
    )
    grain = ["controllable", "reason_category"]
    category_totals = roll_up(
        reason_totals.join(star.reasons.filter(is_stop()), "reason_sk"), grain
    )
    # These windows are cheap: the input has only one row per reason category.
    plant_total = F.sum("downtime_min").over(Window.partitionBy())
    flag_total = F.sum("downtime_min").over(Window.partitionBy("controllable"))
    return category_totals.select(
        *grain,
        "facts",
        downtime_hours(F.col).alias("downtime_hours"),
        percent("downtime_min", plant_total).alias("share_pct"),
        percent(flag_total, plant_total).alias("flag_share_pct"),
    )


def _machine_downtime(star: Star) -> DataFrame:
    return measure_totals(star, ["machine_id"]).select("machine_id", "downtime_min")


def _downtime_sort_order() -> list[Column]:
    return [F.desc("downtime_min"), F.asc("machine_id")]


def _with_downtime_shares(ranked: DataFrame, all_machines: DataFrame) -> DataFrame:
    plant_total = all_machines.select(F.sum("downtime_min")).scalar()
    return ranked.withColumn("plant_min", plant_total).select(
        "machine_id",
        "place",
        downtime_hours(F.col).alias("downtime_hours"),
        percent("downtime_min", "plant_min").alias("share_pct"),
        percent("cumulative_min", "plant_min").alias("cumulative_share_pct"),
    )

"""Benchmark machines against the plant, their peers and the OEE band thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.analytics.totals import measure_totals
from shiftledger.functions.columns import is_true
from shiftledger.functions.measures import (
    OEE_INPUTS,
    round_for_comparison,
    downtime_hours,
    ideal_output,
    oee_band,
    oee_pct,
    sum_where,
    unplanned_downtime_pct,
)
from shiftledger.functions.records import is_implausible
from shiftledger.operators.dedup import first_per_key
from shiftledger.operators.joins import with_group_aggregates
from shiftledger.operators.staging import materialize
from shiftledger.rules import RED_BELOW, WORLD_CLASS_OEE
from shiftledger.schema import BUSINESS_KEY, REASON
from shiftledger.star import Star


def machine_vs_plant(
    star: Star,
    world_class_oee: float = WORLD_CLASS_OEE,
    critical_oee: float = RED_BELOW,
) -> DataFrame:
    """Compare each machine's OEE with the pooled plant OEE and assign a performance class.

    Plant OEE is aggregated from the per-machine totals, so the fact table is scanned only once.
    """
    totals = measure_totals(star, ["machine_id"])
    machine_metrics = totals.select(
        "machine_id",
        "machine_name",
        oee_pct(F.col).alias("oee_pct"),
        totals.select(oee_pct()).scalar().alias("plant_oee_pct"),
    )
    machine_oee = round_for_comparison("oee_pct")
    performance_class = (
        F.when(machine_oee >= world_class_oee, "World Class")
        .when(
            machine_oee >= round_for_comparison("plant_oee_pct"), "Above Plant Average"
        )
        .when(machine_oee >= critical_oee, "Below Plant Average")
        .when(machine_oee < critical_oee, "Critical Underperformer")
    )
    return machine_metrics.select(
        "*",
        (F.col("oee_pct") - F.col("plant_oee_pct")).alias("difference_points"),
        performance_class.alias("performance_class"),
    )


def peer_comparison(star: Star) -> DataFrame:
    """Compare each machine with the best values for its machine type.

    The highest OEE, lowest positive downtime and lowest unplanned share may each come from a
    different machine.
    """
    machine_metrics = measure_totals(star, ["machine_id"], matching=[REASON]).select(
        "machine_id",
        "machine_type",
        oee_pct(F.col).alias("oee_pct"),
        downtime_hours(F.col).alias("downtime_hours"),
        unplanned_downtime_pct(F.col).alias("unplanned_pct"),
    )
    hours = F.col("downtime_hours")
    with_benchmarks = with_group_aggregates(
        materialize(machine_metrics),
        ["machine_type"],
        best_oee_pct=F.max("oee_pct"),
        least_hours=F.min(F.when(hours > 0, hours)),
        least_unplanned_pct=F.min("unplanned_pct"),
    )
    return with_benchmarks.select(
        "machine_id",
        "machine_type",
        "oee_pct",
        "best_oee_pct",
        "downtime_hours",
        (hours / F.col("least_hours")).alias("downtime_multiple"),
        "unplanned_pct",
        (F.col("unplanned_pct") - F.col("least_unplanned_pct")).alias(
            "unplanned_gap_points"
        ),
    )


def machine_scorecard(records: DataFrame) -> DataFrame:
    """Compute each machine's OEE and band directly from raw records, without a warehouse.

    Duplicate and implausible records are counted but excluded from the measures.
    """
    is_valid = is_true((F.col("theoretical_max_output") > 0) & ~is_implausible())
    flagged_records = (
        records.filter(F.isnotnull("machine_id"))
        .withColumns({"ideal_output": ideal_output(), "is_sound": is_valid})
        .select("record_id", *BUSINESS_KEY, *OEE_INPUTS, "downtime_min", "is_sound")
    )
    sum_valid = sum_where(F.col("is_sound"))
    return (
        first_per_key(
            flagged_records, BUSINESS_KEY, "record_id", surplus=F.count("*") - 1
        )
        .groupBy("machine_id")
        .agg(
            F.sum("surplus").alias("duplicate_records"),
            F.count_if(~F.col("is_sound")).alias("rejected_records"),
            F.count_if("is_sound").alias("sound_records"),
            downtime_hours(sum_valid).alias("downtime_hours"),
            oee_pct(sum_valid).alias("oee_pct"),
        )
        .withColumn("band", oee_band())
    )

"""Effectiveness measures at several grains, and capacity loss analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.analytics.totals import ADDITIVE_COLUMNS, measure_totals, roll_up
from shiftledger.functions import measures
from shiftledger.functions.columns import alias_columns, null_to_zero
from shiftledger.functions.dates import year_month
from shiftledger.operators.frames import union
from shiftledger.operators.joins import lookup_join
from shiftledger.operators.staging import materialize
from shiftledger.schema import DIMENSIONS, FACT, MEASURES, REASON
from shiftledger.star import Star

SUBTOTAL = "(all)"


def machine_measures(star: Star) -> DataFrame:
    """Compute all measures per machine, using only facts that match the reason dimension."""
    totals = measure_totals(star, ["machine_id"], matching=[REASON])
    hours = measures.downtime_hours(F.col).alias("downtime_hours")
    machine_metrics = totals.select("machine_id", *_ratio_columns(), hours)
    return machine_metrics.withColumn("band", measures.oee_band())


def measure_cube(star: Star) -> DataFrame:
    """Build a cube of all measures by machine type, shift and month, labelling subtotals '(all)'.

    Facts are pre-aggregated to the finest grain, so only those totals are expanded into the eight
    grouping sets.
    """
    cube_cols = ["machine_type", "shift_name", "year_month"]
    cube = (
        measure_totals(
            star, ["machine_type", "shift_name", "month_start"], matching=DIMENSIONS
        )
        .withColumn("year_month", year_month("month_start"))
        .cube(*cube_cols)
        .sum(*ADDITIVE_COLUMNS)
        .toDF(*cube_cols, *ADDITIVE_COLUMNS)
    )
    return cube.fillna(SUBTOTAL, cube_cols).select(
        *cube_cols, "facts", *MEASURES, *_ratio_columns()
    )


def oee_pooled_vs_mean(star: Star) -> DataFrame:
    """Compute each machine's pooled OEE and the unweighted mean of its per-shift OEE.

    A single fact's OEE is zero with no good units, undefined with a zero divisor, and otherwise
    simplifies to good units divided by the machine's maximum output. The mean can therefore also
    be derived from sums computed before the join to the machine dimension.
    """
    good_units = F.col("good_units")
    max_output = F.col("theoretical_max_output")
    is_productive = (
        (good_units != 0)
        & (F.col("planned_time_min") != 0)
        & (F.col("run_time_min") != 0)
    )
    totals = measure_totals(
        star,
        ["machine_id"],
        idle_facts=(good_units == 0).cast("int"),
        productive_facts=is_productive.cast("int"),
        productive_good=F.when(is_productive, good_units).otherwise(0),
    )
    oee_count = F.col("idle_facts") + F.when(
        max_output != 0, F.col("productive_facts")
    ).otherwise(0)
    oee_sum = null_to_zero(measures.percent("productive_good", max_output))
    return totals.select(
        "machine_id",
        "facts",
        oee_count.alias("facts_averaged"),
        measures.oee_pct(F.col).alias("pooled_oee_pct"),
        F.try_divide(oee_sum, oee_count).alias("mean_oee_pct"),
    )


def oee_loss_waterfall(star: Star) -> DataFrame:
    """Split planned capacity into the three OEE losses and good units, by machine type and month."""
    grain = ["machine_type", "year_num", "month_num"]
    planned_star = star.replacing(
        FACT, star.facts.filter(F.col("planned_time_min") > 0)
    )
    losses = measure_totals(planned_star, grain).select(
        *grain,
        "capacity_units",
        (F.col("capacity_units") - F.col("ideal_output")).alias("availability_loss"),
        (F.col("ideal_output") - F.col("actual_output")).alias("performance_loss"),
        (F.col("actual_output") - F.col("good_units")).alias("quality_loss"),
        "good_units",
    )
    availability_loss = measures.round_for_comparison("availability_loss")
    performance_loss = measures.round_for_comparison("performance_loss")
    largest_loss = (
        F.when(
            availability_loss >= F.greatest(performance_loss, "quality_loss"),
            "availability",
        )
        .when(performance_loss >= F.col("quality_loss"), "performance")
        .otherwise("quality")
    )
    return losses.withColumn("largest_loss", largest_loss)


def selection_kpis(star: Star, selections: DataFrame) -> DataFrame:
    """Compute KPIs per dashboard selection. A null or empty machine list selects the whole plant.

    Selections are rolled up from per-machine totals, and the plant totals are computed only once.
    """
    totals = measure_totals(star, ["machine_id"]).select(
        "machine_sk", "facts", *MEASURES, "ideal_output"
    )
    all_machines = star.machines.select(
        "machine_sk", "machine_id", F.lit(1).alias("machines")
    )
    machine_totals = materialize(all_machines.join(totals, "machine_sk", "left"))

    machine_id = F.explode(F.array_distinct("machine_ids")).alias("machine_id")
    selected = lookup_join(
        selections.select("selection_id", machine_id), machine_totals, ["machine_id"]
    )
    plant_totals = (
        roll_up(machine_totals, [], "machines").select(F.struct("*")).scalar()
    )
    plant_selections = (
        selections.filter(null_to_zero(F.array_size("machine_ids")) == 0)
        .withColumn("plant", plant_totals)
        .select("selection_id", "plant.*")
    )
    return union(
        [roll_up(selected, ["selection_id"], "machines"), plant_selections]
    ).select(
        "selection_id",
        null_to_zero("machines").alias("machines"),
        null_to_zero("facts").alias("facts"),
        *alias_columns(measures.oee_components(F.col)),
        measures.downtime_hours(F.col).alias("downtime_hours"),
        measures.oee_pct(F.col).alias("oee_pct"),
    )


def _ratio_columns() -> list[Column]:
    oee = measures.oee_pct(F.col)
    return [
        *alias_columns(measures.oee_components(F.col)),
        measures.defect_rate_pct(F.col).alias("defect_rate_pct"),
        measures.unplanned_downtime_pct(F.col).alias("unplanned_pct"),
        oee.alias("oee_pct"),
        measures.world_class_gap(oee).alias("gap_points"),
    ]

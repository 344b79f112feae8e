"""OEE comparisons across shifts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.analytics.totals import measure_totals
from shiftledger.functions.columns import explode_rows
from shiftledger.functions.measures import (
    MeasureAggregator,
    round_for_comparison,
    oee_pct,
    sum_where,
)
from shiftledger.operators.frames import create_constant_df, union
from shiftledger.rules import AFTERNOON, MORNING, NIGHT
from shiftledger.star import Star

FACTORS = {"shift": "shift_name", "weekday": "weekday_name"}


def shift_rank(star: Star) -> DataFrame:
    """Rank shifts by descending OEE per machine name. Ties share a rank and leave a gap."""
    grain = ["machine_name", "shift_name"]
    rank_window = Window.partitionBy("machine_name").orderBy(
        round_for_comparison("oee_pct").desc_nulls_last()
    )
    oee_df = measure_totals(star, grain).select(*grain, oee_pct(F.col).alias("oee_pct"))
    return oee_df.withColumn("shift_rank", F.rank().over(rank_window))


def shift_gap_by_machine(star: Star) -> DataFrame:
    """Pivot each machine's OEE by shift and add the morning-minus-night gap."""
    return (
        measure_totals(star, ["machine_id", "shift_name"])
        .groupBy("machine_sk", "machine_id")
        .agg(
            oee_pct(_sum_for_shift(MORNING)).alias("morning_oee_pct"),
            oee_pct(_sum_for_shift(AFTERNOON)).alias("afternoon_oee_pct"),
            oee_pct(_sum_for_shift(NIGHT)).alias("night_oee_pct"),
        )
        .withColumn("gap_points", F.col("morning_oee_pct") - F.col("night_oee_pct"))
        .drop("machine_sk")
    )


def shift_gap_by_month(star: Star) -> DataFrame:
    """Compute the plant's morning-minus-night OEE gap per month and across all months."""

    def overall_oee(shift: str) -> Column:
        # The unpartitioned window is safe: there is only one row per calendar month.
        return oee_pct(
            lambda column: F.sum(_sum_for_shift(shift)(column)).over(
                Window.partitionBy()
            )
        )

    morning_oee = oee_pct(_sum_for_shift(MORNING))
    night_oee = oee_pct(_sum_for_shift(NIGHT))
    return (
        measure_totals(star, ["year_num", "month_num", "shift_name"])
        .groupBy("year_num", "month_num")
        .agg(
            morning_oee.alias("morning_oee_pct"),
            night_oee.alias("night_oee_pct"),
            (morning_oee - night_oee).alias("gap_points"),
            (overall_oee(MORNING) - overall_oee(NIGHT)).alias("overall_gap_points"),
        )
    )


def factor_spread(star: Star, factors: Mapping[str, str] = FACTORS) -> DataFrame:
    """Compute the OEE spread between the best and worst level of each factor (a string column)."""
    factor_levels = explode_rows(
        {"factor": F.lit(name), "level": F.col(column)}
        for name, column in factors.items()
    )
    oee_df = (
        measure_totals(star, list(factors.values()))
        .select("*", factor_levels)
        .groupBy("factor", "level")
        .agg(oee_pct().alias("oee_pct"))
    )
    all_factors_df = create_constant_df(
        oee_df.sparkSession, "factor STRING", zip(factors)
    )
    best, worst = best_and_worst("level", tie_break="level")
    return (
        union([oee_df, all_factors_df])
        .groupBy("factor")
        .agg(
            F.count("oee_pct").cast("int").alias("level_count"),
            best["level"].alias("best_level"),
            best["oee_pct"].alias("best_oee_pct"),
            worst["level"].alias("worst_level"),
            worst["oee_pct"].alias("worst_oee_pct"),
            (best["oee_pct"] - worst["oee_pct"]).alias("spread_points"),
        )
    )


def best_and_worst(label_column: str, tie_break: str) -> tuple[Column, Column]:
    """Return aggregates for the label and ``oee_pct`` of the highest- and lowest-OEE rows."""

    def first_by(sort_key: Column) -> Column:
        ordering = F.when(F.isnotnull("oee_pct"), F.struct(sort_key, tie_break))
        return F.min_by(F.struct(label_column, "oee_pct"), ordering)

    return first_by(-round_for_comparison("oee_pct")), first_by(
        round_for_comparison("oee_pct")
    )


def _sum_for_shift(shift: str) -> MeasureAggregator:
    return sum_where(F.col("shift_name") == shift)

"""How OEE moves over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.analytics.totals import (
    machine_day_window,
    daily_totals,
    measure_totals,
)
from shiftledger.functions.columns import null_to_zero
from shiftledger.functions.measures import (
    round_for_comparison,
    oee_pct,
    sum_over,
    sum_where,
)
from shiftledger.schema import DATE
from shiftledger.star import Star

_MONTH = ("year_num", "month_num")


def rolling_oee(star: Star, months: int = 3) -> DataFrame:
    """Each machine's monthly OEE, with the plain mean over its latest months.

    Months without facts are skipped, not counted as zero, and early rows average fewer values.
    """
    monthly = measure_totals(star, ["machine_id", *_MONTH]).withColumn(
        "oee_pct", oee_pct(F.col)
    )
    recent = (
        Window.partitionBy("machine_sk").orderBy(*_MONTH).rowsBetween(1 - months, 0)
    )
    return monthly.select(
        "machine_id",
        *_MONTH,
        "oee_pct",
        F.avg("oee_pct").over(recent).alias("rolling_oee_pct"),
        F.count("oee_pct").over(recent).cast("int").alias("months_averaged"),
    )


def oee_mom_change(star: Star) -> DataFrame:
    """The plant's monthly OEE against the previous month with facts."""
    # This window holds one row per calendar month.
    previous = F.lag("oee_pct").over(Window.orderBy(*_MONTH))
    change = round_for_comparison("change_points")
    trend = F.when(change > 0, "▲ Improving").when(change < 0, "▼ Declining")
    return (
        measure_totals(star, _MONTH)
        .select(*_MONTH, oee_pct(F.col).alias("oee_pct"))
        .withColumn("previous_oee_pct", previous)
        .withColumn("change_points", F.col("oee_pct") - F.col("previous_oee_pct"))
        .withColumn("trend", trend.when(change == 0, "Flat"))
    )


def trailing_daily_oee(star: Star, days: int = 30) -> DataFrame:
    """Each machine's daily OEE, and its OEE pooled over the trailing days and the year so far."""
    trailing = machine_day_window().rangeBetween(1 - days, 0)
    until_today = machine_day_window().rangeBetween(Window.unboundedPreceding, 0)
    before_trailing = machine_day_window().rangeBetween(
        Window.unboundedPreceding, -days
    )
    year_to_date = Window.partitionBy("machine_sk", F.year("full_date")).orderBy(
        "day_no"
    )

    # A sliding frame is summed afresh for each row. The difference of two running totals is not,
    # but it is exact only for whole numbers.
    def by_difference(aggregate: Column) -> Column:
        return aggregate.over(until_today) - null_to_zero(
            aggregate.over(before_trailing)
        )

    def trailing_sum(column: str) -> Column:
        total = F.sum(column)
        return (
            total.over(trailing) if column == "ideal_output" else by_difference(total)
        )

    return daily_totals(star).select(
        "machine_id",
        "full_date",
        F.col("oee_pct").alias("day_oee_pct"),
        oee_pct(trailing_sum).alias("trailing_oee_pct"),
        by_difference(F.count("*")).cast("int").alias("trailing_days"),
        oee_pct(sum_over(year_to_date)).alias("ytd_oee_pct"),
    )


def seasonal_degradation(
    star: Star, season_months: Sequence[int] = (6, 7)
) -> DataFrame:
    """The OEE that each machine loses on each shift in the season, against the rest of the year."""
    dates = star.dates.withColumn("in_season", F.col("month_num").isin(*season_months))
    totals = measure_totals(
        star.replacing(DATE, dates),
        ["machine_id", "shift_name", "in_season"],
        matching=[DATE],
    )
    in_season = sum_where(F.col("in_season"))
    out_of_season = sum_where(~F.col("in_season"))
    return (
        totals.groupBy("machine_sk", "machine_id", "shift_name")
        .agg(
            null_to_zero(in_season("facts")).alias("season_facts"),
            null_to_zero(out_of_season("facts")).alias("other_facts"),
            oee_pct(in_season).alias("season_oee_pct"),
            oee_pct(out_of_season).alias("other_oee_pct"),
        )
        .withColumn("drop_points", F.col("other_oee_pct") - F.col("season_oee_pct"))
        .drop("machine_sk")
    )

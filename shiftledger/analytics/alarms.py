"""Anomaly detection on daily machine OEE: red-band streaks, sudden drops and gradual drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.analytics.totals import machine_day_window, daily_totals
from shiftledger.functions.columns import is_true
from shiftledger.functions.measures import is_above, is_below, oee_pct
from shiftledger.rules import RED_BELOW
from shiftledger.star import Star


def red_band_streaks(star: Star, min_days: int = 3) -> DataFrame:
    """Find streaks of red-band production days. Days without facts neither extend nor end one."""
    daily = daily_totals(star).withColumn(
        "is_red", is_true(is_below(F.col("oee_pct"), RED_BELOW))
    )
    with_streak_id = daily.withColumns(
        {
            "streak": F.count_if(~F.col("is_red")).over(machine_day_window()),
            "is_latest": F.lead("day_no").over(machine_day_window()).isNull(),
        }
    )
    return (
        with_streak_id.filter("is_red")
        .groupBy("machine_sk", "machine_id", "streak")
        .agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            F.count("*").alias("red_days"),
            oee_pct().alias("oee_pct"),
            F.bool_or("is_latest").alias("ongoing"),
        )
        .filter(F.col("red_days") >= min_days)
        .drop("machine_sk", "streak")
    )


def oee_drop_anomalies(
    star: Star,
    lookback_days: int = 30,
    min_baseline_days: int = 10,
    z_threshold: float = -3.0,
) -> DataFrame:
    """Find machine-days with unusually low OEE, using a z-score against a trailing baseline."""
    baseline_window = machine_day_window().rangeBetween(-lookback_days, -1)
    daily = daily_totals(star).filter(F.isnotnull("oee_pct"))
    with_baseline = daily.select(
        "machine_id",
        "full_date",
        "oee_pct",
        F.count("*").over(baseline_window).cast("int").alias("baseline_days"),
        F.avg("oee_pct").over(baseline_window).alias("baseline_mean"),
        F.stddev_samp("oee_pct").over(baseline_window).alias("baseline_sd"),
    )
    z_score = F.try_divide(F.col("oee_pct") - F.col("baseline_mean"), "baseline_sd")
    return with_baseline.withColumn("z_score", z_score).filter(
        (F.col("baseline_days") >= min_baseline_days)
        & ~is_above(F.col("z_score"), z_threshold)
        & is_above(F.col("baseline_sd"), 0)
    )


def oee_drift_alarms(
    star: Star, baseline_days: int = 30, allowance: float = 5.0, threshold: float = 80.0
) -> DataFrame:
    """Detect downward OEE drift from the mean of each machine's first ``baseline_days`` days.

    Uses Page's CUSUM test. The sum resets after each alarm, which a window frame cannot express,
    so it is computed by reducing a sorted array per machine. The array has at most one element
    per calendar day.
    """

    def make_state(score: Column, alarms: Column) -> Column:
        return F.struct(score.alias("score"), alarms.alias("alarms"))

    def update_state(state: Column, day: Column) -> Column:
        shortfall = F.col("baseline_pct") - allowance - day["oee_pct"]
        score = F.greatest(F.lit(0.0), state["score"] + shortfall)
        alarm = F.struct(day["full_date"].alias("alarm_date"), score.alias("score"))
        reset_state = make_state(F.lit(0.0), F.array_append(state["alarms"], alarm))
        return F.when(is_above(score, threshold), reset_state).otherwise(
            make_state(score, state["alarms"])
        )

    series = (
        daily_totals(star)
        .filter(F.isnotnull("oee_pct"))
        .repartition("machine_sk")
        .groupBy("machine_sk", "machine_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("full_date", "oee_pct"))).alias("days")
        )
        .filter(F.size("days") > baseline_days)
    )
    baseline_values = F.slice("days.oee_pct", 1, baseline_days)
    baseline = (
        F.reduce(baseline_values, F.lit(0.0), lambda total, oee: total + oee)
        / baseline_days
    )
    monitored_days = F.slice("days", baseline_days + 1, F.size("days"))
    empty_alarms = F.array().cast("ARRAY<STRUCT<alarm_date: DATE, score: DOUBLE>>")
    alarms = F.reduce(
        monitored_days, make_state(F.lit(0.0), empty_alarms), update_state
    )["alarms"]
    exploded = series.withColumn("baseline_pct", baseline).select(
        "machine_id",
        "baseline_pct",
        F.posexplode(alarms).alias("earlier_alarms", "alarm"),
    )
    alarm_no = (F.col("earlier_alarms") + 1).alias("alarm_no")
    return exploded.select(
        "machine_id", "alarm.alarm_date", alarm_no, "baseline_pct", "alarm.score"
    )

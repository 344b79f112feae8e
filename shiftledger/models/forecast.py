"""Weekly OEE forecasts: each machine's recent level plus the plant's seasonal effect."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.analytics.totals import measure_totals
from shiftledger.functions.measures import oee_pct
from shiftledger.operators.frames import few_rows
from shiftledger.operators.staging import materialize, scratch_scope
from shiftledger.sources.namespace import Namespace
from shiftledger.star import Star

HALF_LIFE_WEEKS = 4

# Cap the decay so that the weights of a long-retired machine do not all underflow to zero.
_MAX_HALF_LIVES = 500


def compute_weekly_oee(star: Star) -> DataFrame:
    """Compute OEE per machine for each week that has facts. Weeks start on Monday."""
    grain = ["machine_id", "week_start"]
    return measure_totals(star, grain).select(
        *grain, "facts", oee_pct(F.col).alias("oee_pct")
    )


def forecast_weeks(
    weekly_df: DataFrame, cutoff_week: datetime.date | None, weeks: int
) -> DataFrame:
    """Forecast the weeks after ``cutoff_week`` for each machine with history up to that week.

    The level is the mean of seasonally adjusted weekly OEE, weighted by fact count and recency.
    """
    history_df = _filter_history(weekly_df, cutoff_week)
    seasonal_effect = F.element_at(
        F.lit(_estimate_seasonal_effects(history_df)), _month_of_week()
    )
    half_lives = F.datediff(F.lit(cutoff_week), "week_start") / (7 * HALF_LIFE_WEEKS)
    weight = F.col("facts") * 0.5 ** F.least(half_lives, F.lit(_MAX_HALF_LIVES))
    level = F.sum(weight * (F.col("oee_pct") - seasonal_effect)) / F.sum(weight)
    return (
        history_df.groupBy("machine_id")
        .agg(level.alias("level"))
        .withColumn("weeks_ahead", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
        .withColumn(
            "week_start", F.date_add(F.lit(cutoff_week), 7 * F.col("weeks_ahead"))
        )
        .withColumn("forecast_oee_pct", F.col("level") + seasonal_effect)
        .drop("level")
    )


def forecast_oee(star: Star, weeks: int = 4) -> DataFrame:
    """Forecast each machine's OEE for the weeks after the latest facts."""
    weekly_df = materialize(compute_weekly_oee(star))
    (last_week,) = weekly_df.select(F.max("week_start")).first()
    return forecast_weeks(weekly_df, last_week, weeks)


@scratch_scope()
def backtest_forecast(star: Star, namespace: Namespace, weeks: int = 4) -> DataFrame:
    """Hold out the latest weeks, forecast them from earlier data and join the actual values.

    Also publishes ``oee_forecast_errors`` with the mean absolute error per forecast horizon, for
    both the model and a baseline that always predicts the plant mean.
    """
    weekly_df = materialize(compute_weekly_oee(star))
    (cutoff_week,) = weekly_df.select(
        F.date_sub(F.max("week_start"), 7 * weeks)
    ).first()
    holdout_df = weekly_df.filter(
        F.isnotnull("oee_pct") & (F.col("week_start") > F.lit(cutoff_week))
    )
    actual_df = holdout_df.select(
        "machine_id", "week_start", F.col("oee_pct").alias("actual_oee_pct")
    )
    backtest_df = actual_df.join(
        forecast_weeks(weekly_df, cutoff_week, weeks), ["machine_id", "week_start"]
    )
    backtest_df = namespace.publish("oee_forecast", backtest_df)

    def mean_absolute_error(forecast_column: str) -> Column:
        return F.avg(F.abs(F.col(forecast_column) - F.col("actual_oee_pct")))

    plant_mean = (
        _filter_history(weekly_df, cutoff_week).select(F.avg("oee_pct")).scalar()
    )
    errors_df = (
        backtest_df.withColumn("plant_mean", plant_mean)
        .groupBy("weeks_ahead")
        .agg(
            F.count("*").alias("machines"),
            mean_absolute_error("forecast_oee_pct").alias("mean_absolute_error"),
            mean_absolute_error("plant_mean").alias("baseline_mean_absolute_error"),
        )
    )
    namespace.publish("oee_forecast_errors", errors_df)
    return backtest_df.drop("weeks_ahead")


def _filter_history(
    weekly_df: DataFrame, cutoff_week: datetime.date | None
) -> DataFrame:
    return weekly_df.filter(
        F.isnotnull("oee_pct") & (F.col("week_start") <= F.lit(cutoff_week))
    )


def _month_of_week() -> Column:
    """Return the month that contains the week's Thursday."""
    return F.month(F.date_add("week_start", 3))


def _estimate_seasonal_effects(history_df: DataFrame) -> list[float]:
    """Return the average deviation from per-machine mean OEE for each of the twelve months."""
    machine_mean = F.avg("oee_pct").over(Window.partitionBy("machine_id"))
    deviations_df = history_df.withColumn("deviation", F.col("oee_pct") - machine_mean)
    effects = dict(few_rows(deviations_df.groupBy(_month_of_week()).avg("deviation")))
    return [effects.get(month, 0.0) for month in range(1, 13)]

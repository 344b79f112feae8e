"""Anomaly detection and early warnings from the hourly sensor readings of running machines.

A baseline is a median and a robust spread, so faults in the training data do not inflate it. Each
machine is scored against a weighted average of its own baseline and that of its machine type. The
weight of its own baseline grows with the number of hours it has run.

Any large deviation is an anomaly. Warnings are more specific: wear raises both temperature and
vibration, so a warning is raised when the two are high together, even if neither is extreme. Hours
are split chronologically into three periods: training to fit the baselines, validation to set the
warning threshold, and a holdout to evaluate the warnings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.analytics.signals import (
    RUNNING,
    STOPPED,
    in_state,
    filter_valid_signals,
)
from shiftledger.functions import clock
from shiftledger.functions.columns import alias_columns, null_to_zero
from shiftledger.functions.measures import percent
from shiftledger.operators.frames import union
from shiftledger.operators.joins import broadcast_if_small, lookup_join
from shiftledger.operators.ordering import number_rows
from shiftledger.operators.staging import materialize, scratch_scope
from shiftledger.rules import BREAKDOWN
from shiftledger.session import changed_settings
from shiftledger.sources.namespace import Namespace

TRAINING = "training"
VALIDATION = "validation"
HELD_OUT = "held_out"
# End of the training and validation periods, as fractions of all distinct clock hours.
TRAINING_ENDS, VALIDATION_ENDS = 0.6, 0.8
# The weight of the machine type baseline decays by this factor per training hour of a machine.
TYPE_DECAY = 2 / 3
ANOMALY_THRESHOLD = 4.0
# Target fraction of validation hours with a warning, and the lower bound on the wear threshold.
WARNING_RATE, LEAST_WEAR = 0.05, 2.0
TREND_HOURS = 24

# Minimum spread per reading, roughly the resolution of its sensor.
_MIN_SPREAD = {"temperature_c": 0.5, "vibration_mm_s": 0.1, "units": 4.0}
# Range of values that a working sensor can report.
_VALID_RANGES = {"temperature_c": (-273, 10_000), "vibration_mm_s": (0, 10_000)}
_NORMAL_IQR = 1.349
_QUARTILE_ACCURACY = 1_000
# Use sort-based aggregation on sorted input to avoid storing and merging quantile summaries.
_SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.replaceHashWithSortAgg": "true"}


def aggregate_running_hours(signals: DataFrame, machines: DataFrame) -> DataFrame:
    """Aggregate units and sensor readings per machine for each clock hour in which it ran.

    Invalid values, such as NaN and the fault code -999, are excluded. Each reading is the hourly
    lower median, which is robust to a single outlier, and ``peak_<reading>`` is the hourly maximum.
    """

    def valid_running_reading(sensor: str) -> Column:
        value = F.col("sensors")[sensor]
        return F.when(
            in_state(RUNNING) & value.between(*_VALID_RANGES[sensor]), value
        ).alias(sensor)

    readings_df = filter_valid_signals(signals).select(
        "machine_id",
        _hour_start(),
        "signal_id",
        in_state(RUNNING).alias("running"),
        (F.col("good_units").cast("double") + null_to_zero("defective_units")).alias(
            "units"
        ),
        *map(valid_running_reading, _VALID_RANGES),
    )
    # An hour with a stop produces fewer units for a known reason, so its throughput is not scored.
    throughput = F.when(F.every("running"), F.sum("units"))
    aggregates = {"signals": F.count_if("running"), "units": throughput}
    for sensor in _VALID_RANGES:
        aggregates[sensor] = F.percentile_approx(sensor, 0.5, _QUARTILE_ACCURACY)
        aggregates[f"peak_{sensor}"] = F.max(sensor)
    # Most hours have only a few signals, so map-side aggregation would increase the shuffle size.
    # Deduplication and hourly aggregation share a single shuffle and sort.
    grain = ("machine_id", "hour_start")
    row_number = F.row_number().over(
        Window.partitionBy(*readings_df.columns).orderBy(F.lit(1))
    )
    numbered_df = readings_df.repartition(*grain).withColumn("copy_no", row_number)
    hourly_df = (
        numbered_df.filter(F.col("copy_no") == 1)
        .groupBy(*grain)
        .agg(*alias_columns(aggregates))
    )
    machine_types_df = broadcast_if_small(machines.select("machine_id", "machine_type"))
    enriched_df = hourly_df.filter(F.col("signals") > 0).join(
        machine_types_df, "machine_id", "left"
    )
    return enriched_df.fillna("(unknown)", ["machine_type"])


def fit_baselines(hourly_df: DataFrame, group_key: str) -> DataFrame:
    """Compute each reading's baseline (``hours``, ``center``, ``spread``) per ``group_key``."""

    def baseline(reading: str) -> Column:
        quartiles = F.percentile_approx(reading, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)
        spread = (quartiles[2] - quartiles[0]) / _NORMAL_IQR
        fields = {"hours": F.count(reading), "center": quartiles[1], "spread": spread}
        return F.struct(*alias_columns(fields)).alias(f"{reading}_per_{group_key}")

    return hourly_df.groupBy(group_key).agg(*map(baseline, _MIN_SPREAD))


def score_hours(
    hourly_df: DataFrame, machine_baselines_df: DataFrame, type_baselines_df: DataFrame
) -> DataFrame:
    """Add each reading's robust z-score, the anomaly score and flag, and the wear score and trend.

    ``<reading>_own_weight`` ranges from 0 (machine type baseline only) to 1 (machine baseline
    only). If neither baseline exists it is null, as are the scores and flags that depend on it.
    """
    score_columns = {}
    for reading, min_spread in _MIN_SPREAD.items():
        machine_baseline, type_baseline = F.col(f"{reading}_per_machine_id"), F.col(
            f"{reading}_per_machine_type"
        )
        weight = F.when(
            type_baseline["hours"] > 0,
            1 - TYPE_DECAY ** null_to_zero(machine_baseline["hours"]),
        )
        center, spread = (
            weight * null_to_zero(machine_baseline[stat])
            + (1 - weight) * type_baseline[stat]
            for stat in ("center", "spread")
        )
        z_score = (F.col(reading) - center) / F.greatest(spread, F.lit(min_spread))
        score_columns.update({f"{reading}_own_weight": weight, f"{reading}_z": z_score})

    abs_z_scores = {reading: F.abs(f"{reading}_z") for reading in _MIN_SPREAD}
    score = F.greatest(*abs_z_scores.values())
    top_contributor = F.coalesce(
        *(F.when(abs_z == score, name) for name, abs_z in abs_z_scores.items())
    )
    temperature_z = F.col("temperature_c_z")
    vibration_z = F.col("vibration_mm_s_z")
    wear_score = F.coalesce(
        (temperature_z + vibration_z) / math.sqrt(2), temperature_z, vibration_z
    )
    hour_index = F.unix_date(F.to_date("hour_start")) * 24 + F.hour("hour_start")
    trailing_window = (
        Window.partitionBy("machine_id")
        .orderBy(hour_index)
        .rangeBetween(-TREND_HOURS, -1)
    )

    with_machine_baseline_df = hourly_df.join(
        broadcast_if_small(machine_baselines_df), "machine_id", "left"
    )
    with_baselines_df = lookup_join(
        with_machine_baseline_df, type_baselines_df, ["machine_type"]
    )
    return with_baselines_df.select(
        *hourly_df.columns, *alias_columns(score_columns)
    ).withColumns(
        {
            "anomaly_score": score,
            "main_departure": top_contributor,
            "is_anomaly": score >= ANOMALY_THRESHOLD,
            "wear_score": wear_score,
            "wear_trend": wear_score - F.avg(wear_score).over(trailing_window),
        }
    )


def evaluate_warnings(
    scores_df: DataFrame, signals: DataFrame, horizon_hours: int = 4
) -> DataFrame:
    """Compute the breakdown rate within ``horizon_hours`` for hours with and without a warning.

    The last ``horizon_hours`` are excluded because their outcome is not yet known.
    """
    hour = F.col("hour_start")
    one_hour = clock.minutes(60)
    breakdowns_df = filter_valid_signals(signals).filter(
        in_state(STOPPED) & (F.col("stop_reason") == BREAKDOWN)
    )
    preceding_hours = F.array(
        *(hour - one_hour * offset for offset in range(1, horizon_hours + 1))
    )
    pre_breakdown_df = (
        breakdowns_df.select("machine_id", _hour_start())
        .select("machine_id", F.explode(preceding_hours).alias("hour_start"))
        .distinct()
        .withColumn("broke_down", F.lit(True))
    )
    cutoff_hour = scores_df.select(F.max(hour) - one_hour * horizon_hours).scalar()
    return (
        scores_df.filter(hour <= cutoff_hour)
        .join(pre_breakdown_df, ["machine_id", "hour_start"], "left")
        .groupBy("period", "is_warning")
        .agg(
            F.count("*").alias("hours"),
            F.count("broke_down").alias("hours_before_breakdown"),
        )
        .withColumn("breakdown_pct", percent("hours_before_breakdown", "hours"))
    )


@scratch_scope()
def detect_signal_anomalies(
    signals: DataFrame,
    machines: DataFrame,
    namespace: Namespace,
    history: DataFrame | None = None,
) -> DataFrame:
    """Fit and publish the baselines, compute the warning threshold, and score every hour.

    ``history`` holds earlier signals. Provide several weeks, since reliable baselines need to span
    cycles of wear and repair. The scores are published as ``signal_scores`` and the evaluation
    metrics as ``signal_warning_quality``.
    """
    signals = signals if history is None else union([history, signals])
    with changed_settings(signals.sparkSession, _SORT_AGGREGATE_SETTINGS):
        hourly_df = _with_period(
            materialize(aggregate_running_hours(signals, machines))
        )
        training_df = hourly_df.filter(F.col("period") == TRAINING)
        # A machine has only one row per hour, so repartition by it. Types use partial aggregation.
        by_machine_df = training_df.repartition("machine_id").sortWithinPartitions(
            "machine_id"
        )
        baselines = namespace.publish_all(
            {
                f"signal_baselines_per_{group_key}": fit_baselines(df, group_key)
                for group_key, df in (
                    ("machine_id", by_machine_df),
                    ("machine_type", training_df),
                )
            }
        )
    scored_df = score_hours(hourly_df, *baselines.values())
    threshold = _compute_warning_threshold(
        scored_df.filter(F.col("period") == VALIDATION)
    )
    warning_columns = {
        "warning_threshold": F.lit(threshold),
        "is_warning": F.col("wear_score") > threshold,
    }
    published_df = namespace.publish(
        "signal_scores", scored_df.withColumns(warning_columns)
    )
    namespace.publish(
        "signal_warning_quality", evaluate_warnings(published_df, signals)
    )
    return published_df


def _compute_warning_threshold(validation_df: DataFrame) -> float:
    """Return the exact ``1 - WARNING_RATE`` quantile of the wear score, at least ``LEAST_WEAR``.

    An approximate quantile would vary with the file layout.
    """
    wear_df = materialize(validation_df.select("wear_score")).dropna()
    rank = math.ceil((1 - WARNING_RATE) * wear_df.count())
    quantile_df = number_rows(wear_df, ["wear_score"], "rank").filter(
        F.col("rank") == rank
    )
    return quantile_df.select(
        F.greatest(F.max("wear_score"), F.lit(LEAST_WEAR))
    ).first()[0]


def _with_period(hourly_df: DataFrame) -> DataFrame:
    """Add the ``period`` column. The first hour is always in training, however short the feed."""
    cutoffs = F.percentile_approx("hour_start", [TRAINING_ENDS, VALIDATION_ENDS])
    # Collect the timestamps as strings to avoid conversion through the driver's local time zone.
    (cutoff_strings,) = (
        hourly_df.select("hour_start")
        .distinct()
        .select(cutoffs.cast("array<string>"))
        .first()
    )
    hour = F.col("hour_start")
    timestamp_type = hourly_df.schema["hour_start"].dataType
    cutoffs = [
        F.lit(cutoff).cast(timestamp_type) for cutoff in cutoff_strings or (None, None)
    ]
    period = (
        F.when(hour <= cutoffs[0], TRAINING)
        .when(hour <= cutoffs[1], VALIDATION)
        .otherwise(HELD_OUT)
    )
    return hourly_df.withColumn("period", period)


def _hour_start() -> Column:
    return F.window("event_time", "1 hour")["start"].alias("hour_start")

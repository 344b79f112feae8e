"""Aggregate raw controller signals into per-shift run time, downtime and unit counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions import clock
from shiftledger.functions.columns import all_present, null_to_zero

RUNNING = "RUNNING"
STOPPED = "STOPPED"

_COUNT_COLUMNS = ("signals", "good_units", "defective_units")


def filter_valid_signals(signals_df: DataFrame) -> DataFrame:
    """Drop signals with a null ``machine_id`` or ``event_time``, which no job can use."""
    return signals_df.filter(all_present(["machine_id", "event_time"]))


def in_state(state: str) -> Column:
    """Return true where ``run_state`` equals ``state`` exactly; a null state gives false."""
    return F.col("run_state").eqNullSafe(state)


def signals_to_shift_records(
    signals_df: DataFrame, max_hold_minutes: int = 30, block_minutes: int = 60
) -> DataFrame:
    """Aggregate signals into one record per machine and shift.

    Each state is carried forward until the next signal, for at most ``max_hold_minutes``.

    Signals can be heavily skewed by machine id, so they are never sorted per machine. They are
    aggregated to one row per timestamp and sorted within time blocks; only one summary row per
    block is needed to carry a state forward to the next block.
    """
    if max_hold_minutes > clock.SHIFT_MINUTES or 60 % block_minutes:
        raise ValueError(
            "a state may hold for one shift at most, and blocks must divide an hour"
        )
    max_hold = clock.minutes(max_hold_minutes)
    zero_duration = clock.minutes(0)
    blocks_df = _aggregate_by_block(
        _aggregate_by_timestamp(signals_df), block_minutes, max_hold
    )

    # A block's last state carries forward to the next block, which may be in the next shift.
    next_signal_time = F.lead("first_time").over(
        Window.partitionBy("machine_id").orderBy("first_time")
    )
    held_until = F.col("last_time") + _hold_duration(
        F.col("last_time"), next_signal_time, max_hold
    )
    crosses_shift_end = F.col("held_until") > F.col("shift.end")
    carryover_flags = F.when(crosses_shift_end, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    segments_df = (
        blocks_df.withColumn("held_until", held_until)
        .withColumn("shift", clock.shift_window("last_time"))
        .withColumn("is_spill", F.explode(carryover_flags))
    )

    def choose_by_shift(
        current_shift_value: Column, next_shift_value: Column
    ) -> Column:
        return F.when(F.col("is_spill"), next_shift_value).otherwise(
            current_shift_value
        )

    def sum_state_seconds(duration_column: str, end_state_column: str) -> Column:
        split_time = F.least("held_until", "shift.end")
        tail_duration = choose_by_shift(
            split_time - F.col("last_time"), F.col("held_until") - split_time
        )
        tail_in_state = F.when(F.col(end_state_column), tail_duration).otherwise(
            zero_duration
        )
        return clock.to_seconds(
            F.sum(
                choose_by_shift(F.col(duration_column), zero_duration) + tail_in_state
            )
        )

    shift_start = choose_by_shift(F.col("shift.start"), F.col("shift.end"))
    return segments_df.groupBy("machine_id", *clock.shift_slot(shift_start)).agg(
        sum_state_seconds("running", "ends_running").alias("run_seconds"),
        sum_state_seconds("stopped", "ends_stopped").alias("down_seconds"),
        *(
            F.sum(choose_by_shift(F.col(column), F.lit(0))).alias(column)
            for column in _COUNT_COLUMNS
        ),
    )


def _aggregate_by_timestamp(signals_df: DataFrame) -> DataFrame:
    """Deduplicate signals and aggregate them to one row per machine and timestamp.

    For simultaneous signals, the state comes from the highest ``signal_id``.
    """
    valid_df = filter_valid_signals(signals_df).select(
        "signal_id",
        "machine_id",
        "event_time",
        "good_units",
        "defective_units",
        in_state(RUNNING).alias("is_running"),
        in_state(STOPPED).alias("is_stopped"),
    )
    return (
        valid_df.distinct()
        .groupBy("machine_id", "event_time")
        .agg(
            F.max_by("is_running", "signal_id").alias("is_running"),
            F.max_by("is_stopped", "signal_id").alias("is_stopped"),
            F.count("*").alias("signals"),
            F.sum(null_to_zero("good_units")).alias("good_units"),
            F.sum(null_to_zero("defective_units")).alias("defective_units"),
        )
    )


def _aggregate_by_block(
    events_df: DataFrame, block_minutes: int, max_hold: Column
) -> DataFrame:
    """Compute state durations, counts and the final state per machine and time block."""

    def sum_state_duration(state_column: str) -> Column:
        return F.sum(
            F.when(F.col(state_column), F.col("held")).otherwise(clock.minutes(0))
        )

    block_window = Window.partitionBy("machine_id", "block").orderBy("event_time")
    duration = _hold_duration(
        F.col("event_time"), F.lead("event_time").over(block_window), max_hold
    )
    return (
        events_df.withColumn(
            "block", F.window("event_time", f"{block_minutes} minutes")["start"]
        )
        .withColumn("held", duration)
        .groupBy("machine_id", "block")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.max_by("is_running", "event_time").alias("ends_running"),
            F.max_by("is_stopped", "event_time").alias("ends_stopped"),
            sum_state_duration("is_running").alias("running"),
            sum_state_duration("is_stopped").alias("stopped"),
            *(F.sum(column).alias(column) for column in _COUNT_COLUMNS),
        )
    )


def _hold_duration(
    start_time: Column, next_signal_time: Column, max_hold: Column
) -> Column:
    return F.least(F.coalesce(next_signal_time, start_time) - start_time, max_hold)

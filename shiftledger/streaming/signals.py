"""Streaming jobs over the controller signal stream. Redelivered signals are deduplicated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.analytics.signals import STOPPED, in_state, filter_valid_signals
from shiftledger.functions import clock
from shiftledger.functions.columns import all_present, alias_columns, null_to_zero
from shiftledger.functions.dates import parse_iso_date
from shiftledger.functions.measures import percent
from shiftledger.operators.frames import union
from shiftledger.operators.joins import broadcast_if_small
from shiftledger.operators.staging import materialize
from shiftledger.sources.namespace import Namespace
from shiftledger.streaming.records import SHIFT_KEY_COLUMNS
from shiftledger.streaming.runner import StreamJob
from shiftledger.streaming.tables import FIRST_BATCH, KeyedTable, RowDeduplicator

_SIGNAL_COLUMNS = {
    "signal_id": "BIGINT",
    "machine_id": "STRING",
    "event_time": "TIMESTAMP_NTZ",
}
_INTERVAL_COLUMNS = {
    "machine_id": "STRING",
    "first_time": "TIMESTAMP_NTZ",
    "last_time": "TIMESTAMP_NTZ",
}
_CAUSE_TYPE = (
    "STRUCT<event_time: TIMESTAMP_NTZ, signal_id: BIGINT, stop_reason: STRING>"
)


def build_machine_monitor_job(
    signals: DataFrame,
    machines: DataFrame,
    namespace: Namespace,
    window_minutes: int = 60,
    slide_minutes: int = 30,
) -> StreamJob:
    """Build the job that maintains ``live_machine_oee``: sliding-window counts and OEE per machine.

    A window's OEE is its good units divided by the machine's maximum output per shift, prorated
    to the window length.
    """
    signal_schema = {
        **_SIGNAL_COLUMNS,
        "is_stopped": "BOOLEAN",
        "good_units": "INT",
        "defective_units": "INT",
    }
    deduplicator = _create_signal_deduplicator(
        namespace, "live_machine_signals", signal_schema
    )
    metrics = {
        "signals": F.lit(1),
        "stopped_signals": F.col("is_stopped").cast("int"),
        "good_units": null_to_zero("good_units"),
        "defective_units": null_to_zero("defective_units"),
    }
    key = {"machine_id": "STRING", "window_start": "TIMESTAMP_NTZ"}
    columns = {**key, **dict.fromkeys(metrics, "BIGINT"), "live_oee_pct": "DOUBLE"}
    oee_table = KeyedTable(
        namespace, "live_machine_oee", columns, key, day=F.to_date("window_start")
    )
    sliding_window = F.window(
        "event_time", f"{window_minutes} minutes", f"{slide_minutes} minutes"
    )
    max_output_df = broadcast_if_small(
        machines.select("machine_id", "theoretical_max_output")
    )
    window_capacity = F.col("theoretical_max_output") * (
        window_minutes / clock.SHIFT_MINUTES
    )

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*key)
            .agg(*(F.sum(column).alias(column) for column in metrics))
            .join(max_output_df, "machine_id", "left")
            .select(
                *key,
                *metrics,
                percent("good_units", window_capacity).alias("live_oee_pct"),
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = deduplicator.keep_unseen(batch_df, batch_id).select(
            "machine_id",
            sliding_window["start"].alias("window_start"),
            *alias_columns(metrics),
        )
        oee_table.merge(windowed_df, batch_id, aggregate_by_window)

    valid_df = filter_valid_signals(signals).withColumn("is_stopped", in_state(STOPPED))
    return StreamJob(
        namespace, "live_machine_oee", valid_df.select(*signal_schema), process_batch
    )


def build_stop_sessions_job(
    signals: DataFrame, namespace: Namespace, gap_minutes: int = 20
) -> StreamJob:
    """Build the job that maintains ``stop_episodes``: stop signals sessionized per machine.

    A gap longer than ``gap_minutes`` starts a new session. New signals are merged with the stored
    sessions that fall within the gap of their machine's time range in the batch. Sessions that are
    extended, or bridged by a late signal, are retired and replaced by the merged session.
    """
    signal_schema = {**_SIGNAL_COLUMNS, "stop_reason": "STRING"}
    deduplicator = _create_signal_deduplicator(namespace, "stop_signals", signal_schema)
    columns = {**_INTERVAL_COLUMNS, "signals": "BIGINT", "cause": _CAUSE_TYPE}
    sessions_table = KeyedTable(
        namespace, "stop_spans", columns, _INTERVAL_COLUMNS, day=F.to_date("last_time")
    )
    namespace.declare_view(
        "stop_episodes",
        f"SELECT * EXCEPT (cause), cause.stop_reason AS stop_reason FROM {sessions_table.name}",
    )

    def get_candidate_sessions(stops_df: DataFrame, batch_id: int) -> DataFrame:
        gap = clock.minutes(gap_minutes)
        bound_exprs = {
            "since": F.min("event_time") - gap,
            "until": F.max("event_time") + gap,
        }
        bounds_df = materialize(
            stops_df.groupBy("machine_id").agg(*alias_columns(bound_exprs))
        )
        (start_date,) = bounds_df.select(
            F.min("since").cast("date").cast("string")
        ).first()
        recent_df = sessions_table.changes.earlier_from_day(
            stops_df, batch_id, F.lit(start_date).cast("date")
        )
        candidates_df = sessions_table.current(recent_df).join(
            broadcast_if_small(bounds_df), "machine_id"
        )
        return candidates_df.filter("last_time >= since AND first_time <= until").drop(
            *bound_exprs
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stops_df = deduplicator.keep_unseen(batch_df, batch_id)
        incoming_df = _preaggregate_stop_intervals(stops_df, gap_minutes)
        if batch_id == FIRST_BATCH:
            sessions_table.revise(_merge_intervals(incoming_df, gap_minutes), batch_id)
            return
        existing_df = materialize(get_candidate_sessions(stops_df, batch_id))
        merged_df = materialize(
            _merge_intervals(union([existing_df, incoming_df]), gap_minutes)
        )
        join_keys = [*_INTERVAL_COLUMNS, "signals"]
        retired_df = existing_df.join(merged_df, join_keys, "left_anti")
        sessions_table.revise(
            merged_df.join(existing_df, join_keys, "left_anti"), batch_id, retired_df
        )

    stop_signals_df = filter_valid_signals(signals).filter(in_state(STOPPED))
    return StreamJob(
        namespace,
        "stop_episodes",
        stop_signals_df.select(*signal_schema),
        process_batch,
    )


def build_record_signal_match_job(
    signals: DataFrame, records: DataFrame, namespace: Namespace
) -> StreamJob:
    """Build the reconciliation job that maintains ``record_signal_matches``.

    For each shift with signals, their total good units are compared with the shift's latest record.
    Both streams are aggregated into one row per shift, so either may arrive first, and records are
    never joined to individual signals.
    """
    date_col = F.col("full_date")
    signal_schema = {
        **SHIFT_KEY_COLUMNS,
        "signal_id": "BIGINT",
        "signal_good_units": "BIGINT",
    }
    deduplicator = RowDeduplicator(
        namespace, "matched_signals", signal_schema, key=["signal_id"], day=date_col
    )
    value_schema = {
        "signal_good_units": "BIGINT",
        "record_id": "BIGINT",
        "reported_good_units": "INT",
    }
    shifts_table = KeyedTable(
        namespace,
        "shift_good_units",
        {**SHIFT_KEY_COLUMNS, **value_schema},
        key=SHIFT_KEY_COLUMNS,
        day=date_col,
    )
    namespace.declare_view(
        "record_signal_matches",
        f"""SELECT *, CASE WHEN record_id IS NULL THEN 'no_record'
                           WHEN reported_good_units = signal_good_units THEN 'equal'
                           ELSE 'different' END AS status
            FROM {shifts_table.name}
            WHERE signal_good_units IS NOT NULL""",
    )

    def aggregate_by_shift(df: DataFrame) -> DataFrame:
        return df.groupBy(*SHIFT_KEY_COLUMNS).agg(
            F.sum("signal_good_units").alias("signal_good_units"),
            F.max("record_id").alias("record_id"),
            F.max_by("reported_good_units", "record_id").alias("reported_good_units"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_signal = F.isnotnull("signal_id")
        new_signals_df = deduplicator.keep_unseen(batch_df.filter(is_signal), batch_id)
        shifts_table.merge(
            union([new_signals_df, batch_df.filter(~is_signal)]),
            batch_id,
            aggregate_by_shift,
        )

    windowed_df = filter_valid_signals(signals).withColumn(
        "shift", clock.shift_window("event_time")
    )
    signal_units_df = windowed_df.select(
        "signal_id",
        "machine_id",
        *clock.shift_slot("shift.start"),
        null_to_zero("good_units").cast("bigint").alias("signal_good_units"),
    )
    reported_units_df = records.select(
        "record_id",
        "machine_id",
        parse_iso_date().alias("full_date"),
        "shift_name",
        F.col("good_units").alias("reported_good_units"),
    )
    combined_df = union(
        [signal_units_df, reported_units_df.filter(all_present(SHIFT_KEY_COLUMNS))]
    )
    return StreamJob(namespace, "record_signal_matches", combined_df, process_batch)


def _create_signal_deduplicator(
    namespace: Namespace, name: str, columns: Mapping[str, str]
) -> RowDeduplicator:
    return RowDeduplicator(
        namespace, name, columns, key=["signal_id"], day=F.to_date("event_time")
    )


def _preaggregate_stop_intervals(stops_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate stop signals into one interval per machine and tumbling window.

    Windows are ``gap_minutes`` long, so all signals in a window belong to the same session.
    This bounds the rows to sort per machine by elapsed time rather than signal volume.
    """
    cause = F.when(
        F.isnotnull("stop_reason"), F.struct("event_time", "signal_id", "stop_reason")
    )
    return (
        stops_df.groupBy("machine_id", F.window("event_time", f"{gap_minutes} minutes"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("signals"),
            F.min(cause).alias("cause"),
        )
        .drop("window")
    )


def _merge_intervals(intervals_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each machine's intervals that overlap or are at most ``gap_minutes`` apart."""
    machine_window = Window.partitionBy("machine_id").orderBy("first_time", "last_time")
    previous_max_end = F.max("last_time").over(
        machine_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "opens", F.col("first_time") - previous_max_end > clock.minutes(gap_minutes)
        )
        .withColumn("episode", F.count_if("opens").over(machine_window))
        .groupBy("machine_id", "episode")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("signals").alias("signals"),
            F.min("cause").alias("cause"),
        )
        .drop("episode")
    )

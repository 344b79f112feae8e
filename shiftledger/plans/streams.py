"""Streaming jobs that process all available input and resume when rerun on the same target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.schema import EXPORTS, MACHINE, RECORDS, SHIFT, SIGNALS
from shiftledger.sources.namespace import Namespace
from shiftledger.sources.tables import read_label_dimensions, read_table, stream_table
from shiftledger.streaming import exports, records, signals


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Ingest CSV exports as they land; a redelivered file replaces its earlier delivery.

    Returns the records from the latest delivery of each file name, regardless of arrival order.
    """
    stream = stream_table(spark, data_dir, EXPORTS)
    return exports.build_csv_ingest_job(
        stream, target or Namespace.scratch(spark)
    ).catch_up()


def stream_fact_append(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Append valid incoming records to a fact table exactly once, and quarantine the rest.

    Makes facts available before the next batch load. Returns each record's keys and outcome.
    """
    stream = stream_table(spark, data_dir, RECORDS)
    dimensions = read_table(spark, data_dir, MACHINE), *read_label_dimensions(
        spark, data_dir
    )
    return records.build_fact_append_job(
        stream, *dimensions, target or Namespace.scratch(spark)
    ).catch_up()


def stream_latest_record(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Maintain the latest record per date, machine and shift.

    Keeps the highest record id, so resent or out-of-order records cannot overwrite a correction.
    """
    stream = stream_table(spark, data_dir, RECORDS)
    return records.build_latest_records_job(
        stream, target or Namespace.scratch(spark)
    ).catch_up()


def stream_shift_oee(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Update the plant's OEE per date and shift as corrections arrive.

    A corrected record replaces the earlier version in the totals, so it is not double-counted.
    """
    stream = stream_table(spark, data_dir, RECORDS)
    shifts = read_table(spark, data_dir, SHIFT)
    return records.build_shift_oee_job(
        stream, shifts, target or Namespace.scratch(spark)
    ).catch_up()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Count invalid and late records per hour of arrival.

    Detects a terminal sending bad data within the hour instead of at the next batch load.
    """
    stream = stream_table(spark, data_dir, RECORDS)
    label_dims = read_label_dimensions(spark, data_dir)
    return records.build_quality_monitor_job(
        stream, *label_dims, target or Namespace.scratch(spark)
    ).catch_up()


def stream_repeat_breakdown_alerts(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Alert when a machine breaks down in three or more shifts within three days.

    Recurring breakdowns indicate that a repair did not address the root cause.
    """
    stream = stream_table(spark, data_dir, RECORDS)
    shifts = read_table(spark, data_dir, SHIFT)
    namespace = target or Namespace.scratch(spark)
    return records.build_breakdown_alerts_job(stream, shifts, namespace).catch_up()


def stream_live_machine_monitor(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Monitor each machine's OEE over a one-hour sliding window of controller signals.

    Lets supervisors spot an underperforming machine while the shift is still in progress.
    """
    stream = stream_table(spark, data_dir, SIGNALS)
    machines = read_table(spark, data_dir, MACHINE)
    namespace = target or Namespace.scratch(spark)
    return signals.build_machine_monitor_job(stream, machines, namespace).catch_up()


def stream_stop_sessions(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Sessionize each machine's stop signals as they arrive.

    A stopped machine keeps emitting signals, so stops should be counted and analysed per session.
    """
    stream = stream_table(spark, data_dir, SIGNALS)
    return signals.build_stop_sessions_job(
        stream, target or Namespace.scratch(spark)
    ).catch_up()


def stream_record_signal_match(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Reconcile shift records with controller signals and report mismatches in good units.

    A mismatch indicates a data entry error or a faulty counter. A shift with no record is overdue.
    """
    streams = stream_table(spark, data_dir, SIGNALS), stream_table(
        spark, data_dir, RECORDS
    )
    return signals.build_record_signal_match_job(
        *streams, target or Namespace.scratch(spark)
    ).catch_up()

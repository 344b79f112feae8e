"""Streaming jobs that consume the shift record feed."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import all_present, is_true, alias_columns
from shiftledger.functions.dates import parse_iso_date
from shiftledger.functions.measures import ideal_output, oee_pct
from shiftledger.functions.records import has_all_measures, is_implausible
from shiftledger.keys import fk_lookup
from shiftledger.operators.concurrency import run_concurrently
from shiftledger.operators.dedup import latest_per_key
from shiftledger.operators.frames import few_rows
from shiftledger.rules import BREAKDOWN
from shiftledger.schema import BUSINESS_KEY, CORE_FIELDS, FACT_KEYS, MEASURES, RECORDS
from shiftledger.sources.namespace import Namespace
from shiftledger.streaming.runner import StreamJob
from shiftledger.streaming.tables import AppendTable, KeyedTable, RowDeduplicator
from shiftledger.warehouse.build import rename_measures

SHIFT_KEY_COLUMNS = {
    "machine_id": "STRING",
    "full_date": "DATE",
    "shift_name": "STRING",
}


def build_fact_append_job(
    records: DataFrame,
    machines: DataFrame,
    shifts: DataFrame,
    reasons: DataFrame,
    namespace: Namespace,
) -> StreamJob:
    """Build the job that appends valid records to ``appended_facts`` and quarantines the rest.

    Rejected records are stored unchanged with their cause. ``record_outcomes`` unions both tables.
    """
    key_columns = dict.fromkeys(FACT_KEYS, "BIGINT")
    fact_columns = {
        "record_id": "BIGINT",
        **key_columns,
        **dict.fromkeys(MEASURES, "INT"),
    }
    fact_table = AppendTable(namespace, "appended_facts", fact_columns)
    quarantine_table = AppendTable(
        namespace,
        "append_quarantine",
        {**RECORDS.columns, **key_columns, "cause": "STRING"},
    )
    keys_sql = ", ".join(FACT_KEYS)
    namespace.declare_view(
        "record_outcomes",
        f"""SELECT record_id, 'appended' AS outcome, {keys_sql}, {', '.join(MEASURES)}
            FROM {fact_table.name}
            UNION ALL
            SELECT record_id, cause, {keys_sql}, {', '.join(MEASURES.values())}
            FROM {quarantine_table.name}""",
    )
    rejection_cause = (
        F.when(F.isnull("date_key"), "bad_date")
        .when(F.isnull("machine_sk"), "unknown_machine")
        .when(F.isnull("shift_sk"), "bad_shift")
        .when(F.isnull("reason_sk"), "bad_reason")
        .when(~has_all_measures(), "null_measure")
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = fk_lookup(batch_df, machines, shifts, reasons).withColumn(
            "cause", rejection_cause
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: fact_table.append(
                rename_measures(validated_df.filter(F.isnull("cause"))), batch_id
            ),
            lambda: quarantine_table.append(
                validated_df.filter(F.isnotnull("cause")), batch_id
            ),
        )

    return StreamJob(namespace, "record_outcomes", records, apply_batch)


def build_latest_records_job(records: DataFrame, namespace: Namespace) -> StreamJob:
    """Build the job for ``current_records``: the latest raw record per date, machine and shift."""
    record_columns = {
        "record_id": "BIGINT",
        "received_at": "TIMESTAMP_NTZ",
        **CORE_FIELDS,
    }
    table = KeyedTable(
        namespace,
        "current_records",
        {**record_columns, "versions": "BIGINT"},
        BUSINESS_KEY,
        day=parse_iso_date(),
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, BUSINESS_KEY, "record_id", versions=F.sum("versions"))

    keyed_df = records.filter(all_present(BUSINESS_KEY)).select(
        *record_columns, F.lit(1).alias("versions")
    )
    apply_batch = functools.partial(table.merge, combine=deduplicate)
    return StreamJob(namespace, "current_records", keyed_df, apply_batch)


def build_shift_oee_job(
    records: DataFrame, shifts: DataFrame, namespace: Namespace
) -> StreamJob:
    """Build the job for ``shift_oee``: plant totals and OEE per date and shift.

    Only the latest records count: each batch adds its records and subtracts those they supersede.
    Ideal output is stored as a decimal so rounding errors do not accumulate across corrections.
    """
    measure_columns = dict.fromkeys(
        ["planned_time_min", "run_time_min", "good_units"], "BIGINT"
    )
    measure_columns["ideal_output"] = "DECIMAL(38, 15)"
    record_columns = {**SHIFT_KEY_COLUMNS, "record_id": "BIGINT", **measure_columns}
    latest_table = KeyedTable(
        namespace,
        "shift_oee_records",
        record_columns,
        SHIFT_KEY_COLUMNS,
        day=F.col("full_date"),
    )
    grain = {"full_date": "DATE", "shift_name": "STRING"}
    additive_columns = {"machines": "BIGINT", **measure_columns}
    totals_columns = {**grain, **additive_columns, "oee_pct": "DOUBLE"}
    totals_table = KeyedTable(
        namespace, "shift_totals", totals_columns, grain, day=F.col("full_date")
    )
    namespace.declare_view(
        "shift_oee", f"SELECT * EXCEPT (ideal_output) FROM {totals_table.name}"
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*grain).agg(
            *(F.sum(column).alias(column) for column in additive_columns)
        )
        return totals_df.withColumn(
            "oee_pct", oee_pct(lambda column: F.col(column).cast("double"))
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_table.merge(batch_df, batch_id, _latest_per_shift_key)
        changes_df = latest_table.changed_in(batch_df, batch_id).withColumn(
            "machines", F.lit(1)
        )
        deltas = {
            column: F.when(F.col("is_added"), F.col(column)).otherwise(-F.col(column))
            for column in additive_columns
        }
        totals_table.merge(
            changes_df.select(*grain, *alias_columns(deltas)),
            batch_id,
            aggregate_totals,
        )

    ideal_output_col = ideal_output().cast(measure_columns["ideal_output"])
    enriched_df = _filter_valid_shift_keys(records, shifts).withColumn(
        "ideal_output", ideal_output_col
    )
    valid_df = enriched_df.filter(all_present(record_columns)).select(*record_columns)
    return StreamJob(namespace, "shift_oee", valid_df, apply_batch)


def build_quality_monitor_job(
    records: DataFrame,
    shifts: DataFrame,
    reasons: DataFrame,
    namespace: Namespace,
    late_after_days: int = 2,
    state_partitions: int = 4,
) -> StreamJob:
    """Build the job for ``hourly_quality``: counts of invalid and late records per arrival hour.

    The state is only one row per hour, so this job uses a native streaming aggregation.
    """
    is_known_shift = F.col("shift_name").isin(_names(shifts, "shift_name"))
    is_known_reason = F.col("downtime_reason").isin(_names(reasons, "reason_name"))
    days_late = F.datediff(F.to_date("received_at"), "full_date")
    counts = {
        "records": F.count("*"),
        "with_nulls": F.count_if(~all_present(CORE_FIELDS)),
        "out_of_range": F.count_if(is_implausible()),
        "bad_dates": F.count_if(F.isnull("full_date")),
        "unknown_labels": F.count_if(~is_true(is_known_shift & is_known_reason)),
        "late_records": F.count_if(days_late >= late_after_days),
    }
    hourly_df = (
        records.withColumn("full_date", parse_iso_date())
        .groupBy(F.window("received_at", "1 hour"))
        .agg(*alias_columns(counts))
        .select(F.col("window.start").alias("hour_start"), *counts)
    )
    # The table is small, so partition by the first day of the month rather than by day.
    table = KeyedTable(
        namespace,
        "hourly_quality",
        dict(hourly_df.dtypes),
        key=["hour_start"],
        day=F.trunc(F.to_date("hour_start"), "month"),
    )
    # Spark creates one state store per shuffle partition, which can mean thousands on a cluster.
    shuffle_settings = {"spark.sql.shuffle.partitions": str(state_partitions)}
    return StreamJob(
        namespace,
        "hourly_quality",
        hourly_df,
        table.upsert,
        output_mode="update",
        settings=shuffle_settings,
    )


def build_breakdown_alerts_job(
    records: DataFrame,
    shifts: DataFrame,
    namespace: Namespace,
    min_breakdowns: int = 3,
    window_days: int = 3,
) -> StreamJob:
    """Build the job for ``breakdown_alerts``: repeated machine breakdowns in a rolling window.

    A breakdown date raises an alert if the window ending on it has at least ``min_breakdowns``
    shifts with a breakdown. Each new breakdown is added to every window that contains it, so a
    late-arriving record can trigger an alert for a past date without rescanning history.
    """
    deduplicator = RowDeduplicator(
        namespace,
        "breakdown_shifts",
        SHIFT_KEY_COLUMNS,
        key=SHIFT_KEY_COLUMNS,
        day=F.col("full_date"),
    )
    key_columns = {"machine_id": "STRING", "alert_date": "DATE"}
    columns = {
        **key_columns,
        "breakdowns": "INT",
        "first_date": "DATE",
        "last_date": "DATE",
    }
    windows_table = KeyedTable(
        namespace, "breakdown_windows", columns, key_columns, day=F.col("alert_date")
    )
    namespace.declare_view(
        "breakdown_alerts",
        f"""SELECT * EXCEPT (last_date) FROM {windows_table.name}
            WHERE last_date = alert_date AND breakdowns >= {min_breakdowns}""",
    )

    def aggregate_windows(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            F.sum("breakdowns").cast("int").alias("breakdowns"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        date = F.col("full_date")
        increments_df = deduplicator.keep_unseen(batch_df, batch_id).select(
            "machine_id",
            F.explode(F.sequence(date, F.date_add(date, window_days - 1))).alias(
                "alert_date"
            ),
            F.lit(1).alias("breakdowns"),
            date.alias("first_date"),
            date.alias("last_date"),
        )
        windows_table.merge(increments_df, batch_id, aggregate_windows)

    breakdowns_df = _filter_valid_shift_keys(
        records.filter(F.col("downtime_reason") == BREAKDOWN), shifts
    )
    return StreamJob(
        namespace,
        "breakdown_alerts",
        breakdowns_df.select(*SHIFT_KEY_COLUMNS),
        apply_batch,
    )


def _latest_per_shift_key(records: DataFrame) -> DataFrame:
    return latest_per_key(records, list(SHIFT_KEY_COLUMNS), "record_id")


def _filter_valid_shift_keys(records: DataFrame, shifts: DataFrame) -> DataFrame:
    """Add ``full_date`` and keep records with a machine ID, a known shift and a valid date."""
    known_shift_df = records.filter(
        F.col("shift_name").isin(_names(shifts, "shift_name"))
    )
    return known_shift_df.withColumn("full_date", parse_iso_date()).filter(
        all_present(SHIFT_KEY_COLUMNS)
    )


def _names(dimension: DataFrame, column: str) -> list[str]:
    return [row[column] for row in few_rows(dimension)]

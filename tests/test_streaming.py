"""Streaming job results are independent of arrival order, batch size and restarts."""

import datetime
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from shiftledger.operators.staging import new_scratch_path
from shiftledger.plans import streams
from shiftledger.plans.catalog import discover_jobs
from shiftledger.plans.cross_checks import load_cross_check_sql
from shiftledger.schema import EXPORTS, RECORDS, SIGNALS
from shiftledger.session import changed_settings
from shiftledger.sources.namespace import Namespace
from shiftledger.sources.tables import stream_table
from shiftledger.streaming.records import build_latest_records_job
from shiftledger.streaming.runner import StreamJob
from tests.awkward_plant import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    list_data_files,
    records,
    values,
    write_tables,
)

FEEDS = (RECORDS, EXPORTS, SIGNALS)
STREAMING_JOBS = [
    name for name, job in discover_jobs().items() if job.__module__ == streams.__name__
]


def die_before_commit(job: StreamJob) -> None:
    """Fail a micro-batch after its writes but before its commit, so that Spark must replay it."""

    def apply_batch_then_fail(batch_df, batch_id):
        job.apply_batch(batch_df, batch_id)
        raise OSError("made-up failure")

    failing_job = StreamJob(
        job.namespace, job.result, job.stream, apply_batch_then_fail, job.output_mode
    )
    failing_job.start(availableNow=True).awaitTermination()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_input_with_replayed_batch_matches_sql(
    spark, namespace, tmp_path, monkeypatch, name
):
    job = discover_jobs()[name]
    tables = generate_edge_case_tables(seed=3)
    data_dir = tmp_path / "data"
    for feed in FEEDS:
        random.Random(name).shuffle(tables[feed])
    write_tables(
        data_dir, {table: rows for table, rows in tables.items() if table not in FEEDS}
    )

    def write_batch(part):
        return write_tables(
            data_dir, {feed: tables[feed][part::3] for feed in FEEDS}, part
        )

    job(spark, write_batch(0), namespace)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(StreamJob, "catch_up", die_before_commit)
        job(spark, write_batch(1), namespace)
    assert_matches_sql(
        job(spark, write_batch(2), namespace), load_cross_check_sql(name), str(data_dir)
    )


def test_late_signal_merges_two_sessions_across_midnight(spark, namespace, tmp_path):
    sunday_night = datetime.datetime(2024, 1, 7, 23, 45)

    def process_stops(part, *stops):
        signals = [
            {
                "signal_id": minutes,
                "machine_id": "M1",
                "event_time": sunday_night + datetime.timedelta(minutes=minutes),
                "run_state": "STOPPED",
                "stop_reason": reason,
            }
            for minutes, reason in stops
        ]
        data_dir = write_tables(tmp_path / "data", {SIGNALS: signals}, part)
        return values(
            streams.stream_stop_sessions(spark, data_dir, namespace),
            "signals",
            "stop_reason",
        )

    assert process_stops(0, (0, None), (40, "Tool Change")) == [
        (1, "Tool Change"),
        (1, None),
    ]
    assert process_stops(1, (20, "Power Failure"), (40, "Tool Change")) == [
        (3, "Power Failure")
    ]
    assert process_stops(2, (0, None)) == [(3, "Power Failure")]


def test_micro_batches_clean_up_scratch_files(spark, namespace, tmp_path):
    for part in range(3):
        resent_records = records(
            {"prod_date": "9999-12-31"}, {"prod_date": "soon"}, first_id=10 * part
        )
        data_dir = write_tables(tmp_path / "data", {RECORDS: resent_records}, part)
    scratch_dir = os.path.dirname(new_scratch_path(spark))
    files_before = list_data_files(scratch_dir)
    job = build_latest_records_job(
        stream_table(spark, data_dir, RECORDS, files_per_batch=1), namespace
    )
    assert values(job.catch_up(), "record_id", "versions") == [(20, 3), (21, 3)]
    assert list_data_files(scratch_dir) == files_before


def test_file_with_old_modification_time_is_processed(spark, namespace, tmp_path):
    data_dir = write_tables(tmp_path / "data", {RECORDS: records({})})
    streams.stream_latest_record(spark, data_dir, namespace)
    processed_files = list_data_files(data_dir)
    write_tables(tmp_path / "data", {RECORDS: records({}, first_id=2)}, part=1)
    (backdated_file,) = list_data_files(data_dir) - processed_files
    one_year_ago = (
        backdated_file.stat().st_mtime - datetime.timedelta(days=365).total_seconds()
    )
    os.utime(backdated_file, (one_year_ago, one_year_ago))
    assert values(
        streams.stream_latest_record(spark, data_dir, namespace), "versions"
    ) == [(2,)]


def test_quality_monitor_limits_state_partitions_and_preserves_session_conf(
    spark, namespace, awkward_dir
):
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        streams.stream_quality_monitor(spark, awkward_dir, namespace)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    state_metadata = spark.read.format("state-metadata").load(
        namespace.path("_checkpoints/hourly_quality")
    )
    assert values(state_metadata, "numPartitions") == [(4,)]


def test_batch_prunes_date_partitions_and_writes_only_affected_keys(
    spark, namespace, tmp_path
):
    history = records({}, {"machine_id": "M2"}, {"prod_date": "2024-06-03"})
    data_dir = write_tables(tmp_path / "data", {RECORDS: history})
    job = build_latest_records_job(
        stream_table(spark, data_dir, RECORDS, files_per_batch=1), namespace
    )
    job.catch_up()

    # Corrupt the June files so that any batch that reads them fails.
    june_files = [
        file
        for file in list_data_files(namespace.location)
        if "2024-06" in file.parent.name
    ]
    for file in june_files:
        file.write_bytes(b"unreadable")
    write_tables(
        tmp_path / "data", {RECORDS: records({"good_units": 7}, first_id=9)}, part=1
    )
    job.catch_up()

    changes = namespace.read("current_records_changes").filter("batch_id = 1")
    assert june_files and values(
        changes, "change", "machine_id", "good_units", "versions"
    ) == [
        ("added", "M1", 7, 2),
        ("retired", "M1", 300, 1),
    ]


def test_compaction_reduces_partitions_without_changing_results(
    spark, namespace, tmp_path, monkeypatch
):
    def make_correction_batch(part):
        invalid_date_record = {"prod_date": "soon", "machine_id": f"M{part % 3}"}
        return {
            RECORDS: records(
                {"good_units": part}, invalid_date_record, first_id=10 * part
            )
        }

    def build_job(namespace):
        return build_latest_records_job(
            stream_table(spark, data_dir, RECORDS, files_per_batch=1), namespace
        )

    def simulate_crash(*_):
        raise OSError("made-up failure")

    for part in range(20):
        data_dir = write_tables(tmp_path / "data", make_correction_batch(part), part)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr("shiftledger.streaming.tables.add_marker", simulate_crash)
        build_job(namespace).catch_up()
    assert values(build_job(namespace).read(), "sum(versions)") == [(2 * 9,)]

    assert_matches_sql(
        build_job(namespace).catch_up(),
        load_cross_check_sql("stream_latest_record"),
        data_dir,
    )
    reopened = Namespace(spark, f"{namespace.name}_again", namespace.location)
    assert values(build_job(reopened).read(), "versions") == [(6,), (7,), (7,), (20,)]
    for catalog in (namespace, reopened):
        active_partitions = (
            catalog.read("current_records_changes_batches")
            .select("batch_id", "span")
            .distinct()
        )
        assert values(active_partitions) == [
            (0, 8),
            (8, 8),
            (16, 1),
            (17, 1),
            (18, 1),
            (19, 1),
        ]

"""Tests for warehouse table state after loads and merges, including failures and reruns."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shiftledger.operators.staging import new_scratch_path
from shiftledger.quality import validation
from shiftledger.quality.gates import CheckFailed
from shiftledger.schema import FACT, MACHINE, RECORDS, STAR_TABLES
from shiftledger.sources.namespace import Namespace
from shiftledger.sources.tables import read_star
from shiftledger.star import Star, star_join
from shiftledger.warehouse import merge, reload, repair, summary
from shiftledger.warehouse.build import build_star
from shiftledger.warehouse.store import LoadFailed, LoadValidationError, Warehouse
from tests.support import (
    list_data_files,
    make_df,
    records,
    measure_shuffle_rows,
    values,
)

EXISTING_RECORDS = records(
    {"machine_id": "M2"},
    {"machine_id": "M2"},
    {"machine_id": "M3"},
    {"machine_id": "M3", "prod_date": "2024-02-01"},
)
INCOMING_RECORDS = records(
    {"machine_id": "M2", "good_units": 111},
    {"machine_id": "M2", "good_units": 222, "machine_name": "Renamed"},
    {"machine_id": "M1", "prod_date": "2024-03-01"},
    first_id=10,
)
INVALID_RECORDS = records({"shift_name": "night"}, {"good_units": None}, first_id=20)

MERGED_FACTS = [(1, "M2", 222), (3, "M3", 300), (4, "M3", 300), (5, "M1", 300)]
RELOADED_FACTS = [(1, "M2", 111), (2, "M2", 222), (3, "M1", 300)]


@pytest.fixture(scope="module")
def stored_star(spark, labels):
    star = build_star(make_df(spark, RECORDS, EXISTING_RECORDS), *labels)
    return Star(
        lambda table: make_df(
            spark, table, [row.asDict() for row in star[table].collect()]
        )
    )


@pytest.fixture
def warehouse(namespace, stored_star):
    seeded_warehouse = Warehouse(namespace)
    seeded_warehouse.copy_from(stored_star)
    return seeded_warehouse


@pytest.fixture
def arriving(spark):
    return make_df(spark, RECORDS, INCOMING_RECORDS)


def collect_facts(warehouse):
    return values(star_join(warehouse.star()), "fact_sk", "machine_id", "good_units")


def list_partition_files(namespace, table, month=""):
    return {
        file
        for file in list_data_files(namespace.path(table.name))
        if month in file.parent.name
    }


def reopen_with_new_catalog(warehouse):
    """Reopen the warehouse as a new application would without a persistent catalog."""
    namespace = warehouse.namespace
    return Warehouse(
        Namespace(namespace.spark, f"{namespace.name}_again", namespace.location)
    )


def test_new_catalog_recovers_existing_tables(warehouse):
    reopened = reopen_with_new_catalog(warehouse)
    assert reopened.namespace.list_tables() == sorted(
        table.name for table in STAR_TABLES
    )
    assert len(collect_facts(reopened)) == len(EXISTING_RECORDS)
    assert (
        reopened.namespace.properties(FACT.name)["foreign_key.machine_sk"]
        == MACHINE.name
    )


def test_copying_warehouse_onto_itself_fails_without_data_loss(spark, warehouse):
    facts_before = collect_facts(warehouse)
    with pytest.raises(AnalysisException, match="also being read"):
        warehouse.copy_from(read_star(spark, warehouse.namespace.location))
    assert collect_facts(warehouse) == facts_before


def test_aborted_reload_writes_nothing(spark, warehouse, labels):
    files_before = list_data_files(warehouse.namespace.location)
    with pytest.raises(reload.LoadAborted) as exc_info:
        reload.reload_strict(
            warehouse,
            make_df(spark, RECORDS, INCOMING_RECORDS + INVALID_RECORDS),
            *labels,
        )
    assert exc_info.value.blocking_records == 2
    assert exc_info.value.unresolved == {
        "date_key": 0,
        "machine_sk": 0,
        "shift_sk": 1,
        "reason_sk": 0,
    }
    assert list_data_files(warehouse.namespace.location) == files_before


def get_latest_load_status(warehouse):
    load_log = warehouse.namespace.read("load_log").orderBy(
        F.desc("ended_at"), "load_order"
    )
    return [
        (entry.status, entry.rows_loaded) for entry in load_log.take(len(STAR_TABLES))
    ]


def test_any_write_failure_preserves_previous_version_and_allows_retry(
    warehouse, arriving, labels
):
    facts_before = collect_facts(warehouse)
    new_star = build_star(arriving, *labels)
    for num_written, table in enumerate(STAR_TABLES):
        failing_df = new_star[table].filter(F.isnull(F.raise_error("made-up failure")))
        with pytest.raises(LoadFailed, match=table.name):
            warehouse.load_star(new_star.replacing(table, failing_df))
        assert collect_facts(warehouse) == facts_before
        statuses = (
            ["not_published"] * num_written
            + ["failed"]
            + ["skipped"] * (4 - num_written)
        )
        assert get_latest_load_status(warehouse) == [
            (status, None) for status in statuses
        ]

    log_entries = reload.reload_strict(warehouse, arriving, *labels)
    assert values(log_entries, "load_order", "rows_loaded") == [
        (1, 2),
        (2, 3),
        (3, 8),
        (4, 2),
        (5, 3),
    ]
    assert collect_facts(warehouse) == RELOADED_FACTS


def test_reload_can_reuse_stored_shift_and_reason_dimensions(warehouse, arriving):
    current_star = warehouse.star()
    reload.reload_strict(warehouse, arriving, current_star.shifts, current_star.reasons)
    assert collect_facts(warehouse) == RELOADED_FACTS


@pytest.mark.parametrize(
    "table, damage, fault",
    [
        (MACHINE, lambda df: df.replace("M2", "ELEVEN-LONG"), "1 too_long_rows"),
        (FACT, lambda df: df.replace(300, None), "4 null_rows"),
        (FACT, lambda df: df.replace(2, 1, "fact_sk"), "1 surplus_rows"),
        (FACT, lambda df: df.replace(20240201, 20240202), "1 orphan_rows"),
    ],
)
def test_load_rejects_constraint_violations(
    warehouse, stored_star, table, damage, fault
):
    facts_before = collect_facts(warehouse)
    with pytest.raises(LoadValidationError, match=f"{table.name} has {fault}"):
        warehouse.load_star(stored_star.replacing(table, damage(stored_star[table])))
    assert collect_facts(warehouse) == facts_before
    assert get_latest_load_status(warehouse) == [("refused", None)] * 5
    warehouse.verify({FACT.name: len(EXISTING_RECORDS)})
    with pytest.raises(CheckFailed):
        warehouse.verify({FACT.name: 0})


def test_existing_reader_keeps_snapshot_while_new_readers_see_new_version(
    warehouse, arriving, labels
):
    facts_before = collect_facts(warehouse)
    snapshot = warehouse.star()
    reload.reload_strict(warehouse, arriving, *labels)
    assert (
        values(star_join(snapshot), "fact_sk", "machine_id", "good_units")
        == facts_before
    )
    assert collect_facts(reopen_with_new_catalog(warehouse)) == RELOADED_FACTS
    assert values(warehouse.namespace.read(FACT.name), "good_units") == [
        (111,),
        (222,),
        (300,),
    ]

    merge.merge_facts(warehouse, arriving)
    assert collect_facts(warehouse) == [(1, "M2", 222), (3, "M1", 300)]


def test_interrupted_or_repeated_repair_does_not_lose_or_duplicate_rows(
    spark, warehouse, stored_star, monkeypatch
):
    base_row = stored_star.facts.filter("fact_sk = 3").first().asDict()
    invalid_rows = [
        base_row,
        {**base_row, "good_units": 1},
        {**base_row, "fact_sk": 9, "date_key": 19990101},
    ]
    facts = stored_star.facts.union(make_df(spark, FACT, invalid_rows))
    warehouse.copy_from(stored_star.replacing(FACT, facts), [FACT])

    def simulate_crash(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "publish_version", simulate_crash)
        repair.repair_facts(warehouse)
    assert warehouse.star().facts.count() == 7
    for _ in range(2):
        assert values(
            repair.repair_facts(warehouse), "fact_sk", "good_units", "outcome"
        ) == [
            (1, 300, "superseded"),
            (2, 300, "kept"),
            (3, 1, "kept"),
            (3, 300, "repeated_key"),
            (3, 300, "repeated_key"),
            (4, 300, "kept"),
            (9, 300, "orphan"),
        ]


def test_quarantine_stores_invalid_records_unchanged(spark, warehouse, labels):
    reload.reload_with_quarantine(
        warehouse, make_df(spark, RECORDS, INCOMING_RECORDS + INVALID_RECORDS), *labels
    )
    quarantined_rows = values(warehouse.namespace.read("quarantined_records"))
    assert [row[:-1] for row in quarantined_rows] == values(
        make_df(spark, RECORDS, INVALID_RECORDS)
    )
    assert [row[-1] for row in quarantined_rows] == ["bad_shift", "null_measure"]
    assert collect_facts(warehouse) == RELOADED_FACTS


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(warehouse, arriving):
    february_files = list_partition_files(warehouse.namespace, FACT, "202402")
    changes = values(merge.merge_facts(warehouse, arriving), "fact_sk", "change_type")
    assert changes == [
        (1, "updated"),
        (3, "unchanged"),
        (4, "unchanged"),
        (5, "inserted"),
    ]
    assert collect_facts(warehouse) == MERGED_FACTS

    merge.merge_facts(warehouse, arriving)
    assert collect_facts(warehouse) == MERGED_FACTS
    machines = values(warehouse.star().machines, "machine_sk", "machine_id")
    assert machines == [(1, "M2"), (2, "M3"), (3, "M1")]
    assert (
        february_files
        and list_partition_files(warehouse.namespace, FACT, "202402") == february_files
    )


@pytest.fixture
def half_merged(warehouse, arriving, monkeypatch):
    """Return a warehouse whose merge failed while replacing partitions, and its staged files."""
    staged_files = []

    def fail_during_replace(namespace, table, df):
        staged_files.extend(Path(urlparse(file).path) for file in df.inputFiles())
        for file in list_partition_files(namespace, FACT, "202401"):
            file.unlink()
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Namespace, "replace_partitions", fail_during_replace)
        merge.merge_facts(warehouse, arriving)
    return warehouse, staged_files


def test_reload_ignores_staged_files_from_failed_merge(half_merged, arriving, labels):
    warehouse, staged_files = half_merged
    # Corrupt the staged files so that reading them would fail.
    for file in staged_files:
        file.write_bytes(b"unreadable")
    reload.reload_strict(warehouse, arriving, *labels)
    warehouse.finish_rewrites()
    assert collect_facts(warehouse) == RELOADED_FACTS


def test_merge_recovers_from_failed_partition_replace_without_data_loss(
    half_merged, arriving
):
    warehouse, staged_files = half_merged
    scratch_dir = Path(urlparse(new_scratch_path(warehouse.spark)).path).parent
    assert staged_files and not any(
        file.is_relative_to(scratch_dir) for file in staged_files
    )
    reopened = reopen_with_new_catalog(warehouse)
    merge.merge_facts(reopened, arriving)
    assert collect_facts(reopened) == MERGED_FACTS


def test_merge_of_sparse_dates_updates_orphan_fact_when_its_date_is_added(
    spark, warehouse, stored_star
):
    facts_with_orphan = stored_star.facts.replace(20240201, 99991231)
    warehouse.copy_from(stored_star.replacing(FACT, facts_with_orphan), [FACT])
    dates = ["9999-12-31", "0001-01-01", "1582-10-10"]
    late_records = records(
        *({"machine_id": "M3", "prod_date": date, "good_units": 7} for date in dates)
    )
    merged_df = merge.merge_facts(warehouse, make_df(spark, RECORDS, late_records))
    assert values(
        merged_df.filter("fact_sk > 2"), "fact_sk", "date_key", "change_type"
    ) == [
        (3, 20240101, "unchanged"),
        (4, 99991231, "updated"),
        (5, 10101, "inserted"),
        (6, 15821010, "inserted"),
    ]


def test_merges_append_to_quarantine_without_duplicates(spark, warehouse):
    facts_before = collect_facts(warehouse)
    for batch in (INVALID_RECORDS, INVALID_RECORDS[1:]):
        merge.merge_facts(warehouse, make_df(spark, RECORDS, batch))
    assert values(warehouse.namespace.read("quarantined_records"), "record_id") == [
        (20,),
        (21,),
    ]
    assert collect_facts(warehouse) == facts_before


def test_merge_machines_preserves_surrogate_keys(warehouse, arriving):
    columns = ("machine_sk", "machine_id", "machine_name", "change_type")
    assert values(merge.merge_machines(warehouse, arriving), *columns) == [
        (1, "M2", "Renamed", "updated"),
        (2, "M3", "Lathe", "unchanged"),
        (3, "M1", "Lathe", "inserted"),
    ]
    stored_rows = values(warehouse.star().machines)
    rerun_rows = values(merge.merge_machines(warehouse, arriving))
    assert rerun_rows == [(*row, "unchanged") for row in stored_rows]


def test_summary_refresh_rewrites_only_affected_partitions(
    namespace, stored_star, arriving
):
    summary.write_summary(namespace, stored_star)
    february_files = list_partition_files(namespace, summary.SUMMARY, "202402")
    columns = ("machine_id", "month_num", "facts", "good_units")
    expected = [
        ("M1", 3, 1, 300),
        ("M2", 1, 1, 222),
        ("M3", 1, 1, 300),
        ("M3", 2, 1, 300),
    ]
    for changes in (["new", "restated", "unchanged", "unchanged"], ["unchanged"] * 4):
        refreshed_df = summary.refresh_summary(namespace, stored_star, arriving)
        assert values(refreshed_df, *columns, "change_type") == [
            (*row, change) for row, change in zip(expected, changes)
        ]
    assert values(namespace.read(summary.SUMMARY.name), *columns) == expected
    assert (
        february_files
        and list_partition_files(namespace, summary.SUMMARY, "202402") == february_files
    )


def test_summary_retains_earlier_refreshes_until_rebuilt(
    spark, namespace, stored_star, arriving
):
    def refresh_and_get_january_good_units(batch_df):
        refreshed_df = summary.refresh_summary(namespace, stored_star, batch_df)
        return values(refreshed_df.filter("month_num = 1"), "machine_id", "good_units")

    # The first record has a lower record_id than the correction already applied to its shift.
    late_records = records(
        {"machine_id": "M2", "good_units": 1}, {"machine_id": "M3", "good_units": 2}
    )
    summary.write_summary(namespace, stored_star)
    assert refresh_and_get_january_good_units(arriving) == [("M2", 222), ("M3", 300)]
    assert refresh_and_get_january_good_units(
        make_df(spark, RECORDS, late_records)
    ) == [("M2", 222), ("M3", 2)]
    summary.write_summary(namespace, stored_star)
    assert refresh_and_get_january_good_units(
        make_df(spark, RECORDS, late_records)
    ) == [("M2", 1), ("M3", 2)]


def test_publish_overwrites_existing_table(spark, namespace):
    namespace.publish("report", spark.range(5))
    assert values(namespace.publish("report", spark.range(1).toDF("other"))) == [(0,)]


def test_primary_key_check_does_not_shuffle_one_row_per_fact(
    spark, stored_star, monkeypatch
):
    shuffle_row_counts = []

    def collect_and_record_shuffles(df):
        shuffle_row_counts.extend(measure_shuffle_rows(df))
        return df.collect()

    monkeypatch.setattr(validation, "few_rows", collect_and_record_shuffles)
    literal_columns = {
        name: F.lit(value) for name, value in stored_star.facts.first().asDict().items()
    }
    facts = spark.range(64_000).withColumns(
        {**literal_columns, "fact_sk": F.col("id") % 63_990}
    )
    violations = validation.count_constraint_violations(
        stored_star.replacing(FACT, facts)
    )
    assert tuple(violations[-1]) == (FACT.name, 64_000, 0, 0, 10, 0)
    assert 0 < max(shuffle_row_counts) < 2_000


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_primary_key_check_is_exact_for_null_and_boundary_keys(
    spark, stored_star, request, session
):
    request.getfixturevalue(session)
    keys = [None, -(2**63), 2**63 - 1, 2**32, 2**32 + 31, *range(-130, 130)]
    facts = make_df(spark, FACT, [{"fact_sk": key} for key in keys + keys[:7] + [None]])
    star = stored_star.replacing(FACT, facts).replacing(
        MACHINE, make_df(spark, MACHINE, [])
    )
    violations = validation.count_constraint_violations(star)
    assert tuple(violations[0]) == (MACHINE.name, 0, 0, 0, 0, 0)
    assert tuple(violations[-1]) == (FACT.name, 273, 273, 0, 8, 273)

"""Test the physical plan properties that jobs need to scale to large, skewed tables."""

import re

import pytest

from shiftledger.plans import loads, pages, reports
from shiftledger.plans.catalog import discover_jobs, writes_tables
from shiftledger.quality import validation
from shiftledger.schema import FACT
from shiftledger.sources.tables import read_star
from shiftledger.star import denormalize_facts
from shiftledger.warehouse.store import Warehouse

# Unpartitioned windows are safe in these jobs: they hold one row per month, reason or top-N rank.
SMALL_GLOBAL_WINDOWS = {
    "controllable_downtime",
    "downtime_by_reason",
    "downtime_reason_share",
    "monthly_downtime_peak",
    "oee_mom_change",
    "shift_gap_by_month",
    "top_downtime_share",
}
ANALYSIS_JOBS = [
    name
    for name, job in discover_jobs().items()
    if job.__module__ in (reports.__name__, pages.__name__) and not writes_tables(job)
]


@pytest.fixture
def plan(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ANALYSIS_JOBS)
def test_no_cross_joins_python_udfs_or_unexpected_global_windows(
    spark, awkward_dir, plan, name
):
    plan_text = plan(discover_jobs()[name](spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)
    global_window = re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan_text
    )
    assert bool(global_window) == (name in SMALL_GLOBAL_WINDOWS)


def test_facts_are_aggregated_before_joining_large_machine_dimension(
    spark, plant_dir, plan, as_if_large
):
    plan_text = plan(reports.oee_pooled_vs_mean(spark, plant_dir))
    plan_tree = plan_text[: plan_text.index("\n\n")]
    assert "Broadcast" not in plan_tree
    assert plan_tree.index("Join") < plan_tree.index("HashAggregate")
    # The fact aggregation and the join share one shuffle; the second shuffle is for the dimension.
    assert plan_tree.count("Exchange") == 2


def test_small_dimensions_are_broadcast_without_shuffle(spark, plant_dir, plan):
    plan_text = plan(loads.fk_lookup(spark, plant_dir))
    assert "BroadcastHashJoin" in plan_text and "hashpartitioning" not in plan_text


def test_scans_use_predicate_pushdown_and_column_pruning(spark, plant_dir, plan):
    assert "GreaterThan(planned_time_min,0)" in plan(
        reports.oee_loss_waterfall(spark, plant_dir)
    )
    assert "ReadSchema: struct<reason_sk:bigint,downtime_min:int>" in plan(
        reports.controllable_downtime(spark, plant_dir)
    )
    assert "EqualTo(machine_id,MC1)" in plan(
        pages.machine_shift_oee(spark, plant_dir, ["MC1"])
    )


def test_plant_benchmark_reuses_machine_aggregation_exchange(spark, plant_dir, plan):
    benchmark_df = reports.machine_vs_plant(spark, plant_dir)
    benchmark_df.collect()
    assert re.search(r"ShuffleQueryStage.*\n.*ReusedExchange", plan(benchmark_df))


def find_fact_scans(plan_text):
    return [
        node
        for node in plan_text.split("\n\n")
        if re.search(rf"Location: .*{FACT.name}", node)
    ]


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_machine_filter_is_pushed_down_to_fact_scan(
    spark, plant_dir, plan, request, session
):
    request.getfixturevalue(session)
    (scan,) = find_fact_scans(plan(pages.machine_shift_oee(spark, plant_dir, ["MC1"])))
    assert "EqualTo(machine_sk," in scan


def test_filters_are_pushed_down_through_salted_lookups(
    spark, plant_dir, namespace, plan, as_if_large
):
    warehouse = Warehouse(namespace)
    warehouse.copy_from(read_star(spark, plant_dir))
    plan_text = plan(
        denormalize_facts(warehouse.star()).filter("fact_sk = 5 AND month_key = 202401")
    )
    (scan,) = find_fact_scans(plan_text)
    assert "_salt" in plan_text and "EqualTo(fact_sk,5)" in scan
    assert re.search(r"PartitionFilters: .*month_key\S* = 202401", scan)


def test_validation_scans_facts_once_for_load_checks_and_twice_for_key_checks(
    spark, plant_dir, plan
):
    star = read_star(spark, plant_dir)
    expected_counts = validation.scheduled_row_counts(star)
    assert (
        len(find_fact_scans(plan(validation.run_load_checks(star, expected_counts))))
        == 1
    )
    assert (
        len(find_fact_scans(plan(validation.validation_report(star, expected_counts))))
        == 3
    )

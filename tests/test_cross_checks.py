"""Tests that jobs with exact results match their reference SQL queries."""

import pytest

from shiftledger.plans.catalog import discover_jobs
from shiftledger.plans.cross_checks import load_cross_check_sql
from tests.support import assert_matches_sql


def assert_job_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        discover_jobs()[name](spark, data_dir), load_cross_check_sql(name), data_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_star",
        "downtime_concentration",
        "export_file_audit",
        "fact_upsert",
        "machine_slicer_kpis",
        "measure_cube",
        "peer_comparison",
        "schedule_gaps",
        "star_join_export",
    ],
)
def test_job_matches_sql_on_full_dataset_without_broadcast(
    spark, plant_dir, as_if_large, name
):
    assert_job_matches_sql(spark, name, plant_dir)

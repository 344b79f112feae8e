"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import pytest

from shiftledger.operators.joins import BROADCAST_LIMIT_SETTING
from shiftledger.session import build_session, changed_settings
from shiftledger.sources.namespace import Namespace
from shiftledger.warehouse.dimensions import dim_downtime_reason, dim_shift
from tests.awkward_plant import generate_edge_case_tables
from tests.support import INPUT_TABLES, get_fixture_dir, write_tables

# Simulate large tables by disabling broadcast joins and AQE partition coalescing, which would
# otherwise reduce small stages to a single task.
_LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A time zone with DST exposes unintended conversions of plant-local timestamps.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with changed_settings(spark, _LARGE_DATA_CONF):
        yield


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(spark, f"test_{abs(hash(tmp_path))}", str(tmp_path / "tables"))


@pytest.fixture(scope="session")
def labels(spark):
    return dim_shift(spark), dim_downtime_reason(spark)


@pytest.fixture(scope="session")
def plant_dir():
    return get_fixture_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["plant_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which only the shift and downtime reason dimensions have rows."""
    rows_by_table = generate_edge_case_tables(seed=1)
    static_dimensions = ("dim_shift", "dim_downtime_reason")
    tables = {
        table: rows_by_table[table] if table.name in static_dimensions else []
        for table in INPUT_TABLES
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)

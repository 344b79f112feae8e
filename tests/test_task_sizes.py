"""The number of rows per task stays bounded for large inputs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shiftledger.operators.joins import BROADCAST_LIMIT_SETTING
from shiftledger.operators.staging import materialize
from shiftledger.schema import DATE, FACT, MACHINE, MEASURES, REASON, SHIFT
from shiftledger.session import changed_settings
from shiftledger.star import MONTH, WIDE_TABLE, Star, denormalize_facts
from shiftledger.warehouse.store import Warehouse
from tests.support import list_data_files, make_df, values

NUM_FACTS = 100_000

# Lower the size thresholds so that the test tables count as large.
_SCALED_DOWN_CONF = {
    BROADCAST_LIMIT_SETTING: "100000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


@pytest.fixture(autouse=True)
def scaled_down(spark):
    with changed_settings(spark, _SCALED_DOWN_CONF):
        yield


def get_max_rows_per_file(df):
    """Return the highest row count of any input file.

    A task writes one file per partition directory, so with a single directory this is the
    largest number of rows that any task sorted.
    """
    rows_per_file = df.select(F.input_file_name().alias("file")).groupBy("file").count()
    return rows_per_file.agg(F.max("count")).first()[0]


def make_single_day_star(spark, labels):
    """Build a star schema with one day of facts in a single file, 10% of them on one machine."""
    facts = spark.range(0, NUM_FACTS, 1, 1).selectExpr(
        "id AS fact_sk",
        "20240101L AS date_key",
        "if(id % 10 = 0, 0, id % 500) AS machine_sk",
        "1L AS shift_sk",
        "0L AS reason_sk",
        *(f"int(id % 480) AS {measure}" for measure in MEASURES),
    )
    machines = make_df(spark, MACHINE, [{"machine_sk": key} for key in range(500)])
    dates = make_df(spark, DATE, [{"date_key": 20240101}])
    tables = {FACT: materialize(facts), MACHINE: machines, DATE: dates}
    return Star.of({**tables, SHIFT: labels[0], REASON: labels[1]})


def test_wide_table_write_spreads_input_split_across_sort_tasks(
    spark, labels, namespace
):
    wide_df = denormalize_facts(make_single_day_star(spark, labels))
    stored_df = namespace.publish(WIDE_TABLE, wide_df, MONTH.name)
    assert get_max_rows_per_file(stored_df) < NUM_FACTS / 3
    checksum = F.count("*"), F.sum(F.hash(*wide_df.columns))
    assert stored_df.columns == wide_df.columns and values(
        stored_df, *checksum
    ) == values(wide_df, *checksum)


@pytest.mark.parametrize("write", [Warehouse.copy_from, Warehouse.write_version])
def test_fact_table_write_spreads_input_split_across_sort_tasks(
    spark, labels, namespace, write
):
    write(Warehouse(namespace), make_single_day_star(spark, labels))
    paths = [
        path for path in list_data_files(namespace.location) if FACT.name in path.parts
    ]
    files = [
        pq.ParquetFile(path).read(["fact_sk", "machine_sk"]).to_pydict()
        for path in paths
    ]
    assert max(len(file["fact_sk"]) for file in files) < NUM_FACTS / 3
    assert sorted(key for file in files for key in file["fact_sk"]) == list(
        range(NUM_FACTS)
    )
    assert all(file["machine_sk"] == sorted(file["machine_sk"]) for file in files)

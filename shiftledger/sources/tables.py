"""Readers for the plant's tables in a data directory.

Each table is either a Parquet file or directory named ``<name>.parquet``, or a directory named
``<name>`` as written by a namespace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.schema import REASON, SHIFT, STAR_TABLES, Table
from shiftledger.star import Star
from shiftledger.storage import get_latest_marker, path_exists

# Each full load writes a new version of the star schema, then publishes it with a marker file.
STAR_VERSIONS = "star_versions"
PUBLISHED_STARS = "_published_stars"


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a source table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def resolve_star_dir(spark: SparkSession, data_dir: str) -> str:
    """Return the directory of the latest published star schema, falling back to ``data_dir``."""
    version = get_latest_marker(spark, f"{data_dir}/{PUBLISHED_STARS}")
    return f"{data_dir}/{STAR_VERSIONS}/{version}" if version else str(data_dir)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    base_dir = resolve_star_dir(spark, data_dir) if table in STAR_TABLES else data_dir
    df = _read_files(spark, base_dir, table)
    return df.select(*table.columns) if table.partitions else df


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema, pinning all five tables to one version despite concurrent loads."""
    star_dir = resolve_star_dir(spark, data_dir)
    return Star(lambda table: _read_files(spark, star_dir, table))


def read_label_dimensions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the shift and reason dimensions used to look up record labels."""
    return read_table(spark, data_dir, SHIFT), read_table(spark, data_dir, REASON)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(table.read_schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(
        table_path(data_dir, table).removesuffix(".parquet") + ".{parquet}"
    )


def _read_files(spark: SparkSession, base_dir: str, table: Table) -> DataFrame:
    """Read a source table, falling back to the namespace layout with its partition columns."""
    source_path = table_path(base_dir, table)
    namespace_path = source_path.removesuffix(".parquet")
    if path_exists(spark, source_path) or not path_exists(spark, namespace_path):
        return spark.read.schema(table.read_schema).parquet(source_path)
    partition_columns = (
        f"{partition.name} {partition.sql_type}" for partition in table.partitions
    )
    return spark.read.schema(
        ", ".join([table.read_schema, *partition_columns])
    ).parquet(namespace_path)

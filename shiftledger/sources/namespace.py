"""A catalog database of Parquet tables where jobs persist their output."""

from __future__ import annotations

import datetime
import functools
import posixpath
import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shiftledger.functions.text import quoted, string_literal
from shiftledger.operators.balancing import rebalance_for_write
from shiftledger.operators.concurrency import run_concurrently
from shiftledger.operators.frames import create_constant_df
from shiftledger.operators.staging import new_scratch_path
from shiftledger.schema import Table
from shiftledger.storage import make_dirs, path_exists, read_text_file, write_text_file


class Namespace:
    """A database with one directory per table under its location, created if it does not exist.

    Tables are external, so a session without a persistent metastore can access existing data as
    soon as it declares them.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        location_clause = (
            f"LOCATION {string_literal(str(location))}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} {location_clause}")
        self.location = unquote(spark.catalog.getDatabase(name).locationUri).rstrip("/")
        self._moved: dict[str, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Namespace:
        """Create a namespace in the shared scratch directory, for runs with no output target."""
        return cls(
            spark, f"shiftledger_{uuid.uuid4().hex[:12]}", new_scratch_path(spark)
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{quoted(self.name)}.{quoted(name)}"

    def path(self, name: str) -> str:
        """Return the directory of a table or other artifact, such as a streaming checkpoint."""
        return self._moved.get(name, f"{self.location}/{name}")

    def new_model_path(self, name: str) -> str:
        """Return a path for a new model version. Versions are retained and sort by timestamp."""
        now = datetime.datetime.now(datetime.timezone.utc)
        return self.path(f"_models/{name}/{now:%Y%m%dT%H%M%S%f}")

    def list_tables(self) -> list[str]:
        """Return the names of all tables and permanent views in alphabetical order."""
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def properties(self, name: str) -> dict[str, str]:
        """Return a table's properties from the catalog."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, including its partition columns."""
        return self.spark.table(self.qualified(name))

    def refresh(self) -> None:
        """Invalidate cached file listings so that writes from other sessions become visible."""
        for name in self.list_tables():
            self.spark.catalog.refreshTable(self.qualified(name))

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or overwrite a table from a DataFrame and return the saved table."""
        if partition_by:
            df = rebalance_for_write(df, [partition_by])
        writer = df.write.options(path=self.path(name), partitionOverwriteMode="static")
        writer.saveAsTable(self.qualified(name), "parquet", "overwrite", partition_by)
        return self.read(name)

    def publish_all(self, results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish multiple DataFrames concurrently."""
        writes = (
            functools.partial(self.publish, name, df) for name, df in results.items()
        )
        return dict(zip(results, run_concurrently(self.spark, *writes)))

    def declare(
        self,
        table: Table,
        not_null: bool = False,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Create a table from its schema if missing, preserving existing definitions and data."""
        name = self.qualified(table.name)
        table_dir = self.path(table.name)
        if self.spark.catalog.tableExists(name):
            return
        dir_existed = path_exists(self.spark, table_dir)
        make_dirs(self.spark, table_dir)
        constraint = " NOT NULL" if not_null else ""
        columns = [
            f"{column} {sql_type}{constraint}"
            for column, sql_type in table.columns.items()
        ]
        columns += [
            f"{partition.name} {partition.sql_type}" for partition in table.partitions
        ]
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)}) USING parquet",
            "OPTIONS (partitionOverwriteMode 'static')",
            f"LOCATION {string_literal(table_dir)}",
        ]
        if table.partitions:
            clauses.append(f"PARTITIONED BY ({', '.join(table.partition_names)})")
        if properties:
            pairs = (
                " = ".join(map(string_literal, pair)) for pair in properties.items()
            )
            clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
        self.spark.sql("\n".join(clauses))
        if table.partitions and dir_existed:
            self.spark.catalog.recoverPartitions(name)

    def relocate(self, table: Table, table_dir: str) -> None:
        """Set the table location used by the next ``declare``. No files are moved or modified."""
        name = self.qualified(table.name)
        self._moved[table.name] = table_dir
        if self.spark.catalog.tableExists(name):
            metadata_rows = self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
            metadata = {row.col_name: row.data_type for row in metadata_rows}
            if table_dir in (metadata["Location"], unquote(metadata["Location"])):
                return
            if metadata["Type"] != "EXTERNAL":
                raise ValueError(
                    f"{name} is not external, so moving it would delete its rows"
                )
            self.spark.sql(f"DROP TABLE {name}")

    def declare_view(self, name: str, query: str) -> None:
        """Create or replace a permanent view over catalog tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def truncate(self, table: Table) -> None:
        """Empty a declared table. Spark's ``TRUNCATE TABLE`` does not support external tables."""
        if self.read(table.name).inputFiles():
            self.truncate_reload(
                table, create_constant_df(self.spark, table.read_schema, [])
            )

    def truncate_reload(self, table: Table, df: DataFrame) -> None:
        """Overwrite all rows of a declared table, preserving its definition."""
        writer = to_storage_layout(table, df).write
        writer.insertInto(self.qualified(table.name), overwrite=True)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a declared table."""
        to_storage_layout(table, df).write.insertInto(self.qualified(table.name))

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` using dynamic partition overwrite.

        An unpartitioned table is fully overwritten. ``df`` must not read from the table's own
        files; use ``rewrite`` if it might.
        """
        name = self.qualified(table.name)
        (
            to_storage_layout(table, df)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self.path(table.name), "overwrite", partitionBy=table.partition_names
            )
        )
        if table.partitions:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def rewrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite partitions with data that may be derived from the table itself.

        Swapping directories is not atomic, so the data is first staged within the namespace. A
        pointer file records the staging path so ``finish_rewrite`` can resume an interrupted swap.
        Returns the staged copy, including any columns that are not in the table schema.
        """
        staging_path = new_scratch_path(self.spark, self.path("rewrites"))
        df.write.parquet(staging_path)
        write_text_file(self.spark, self._rewrite_note(table), staging_path)
        self.finish_rewrite(table)
        return self.spark.read.schema(df.schema).parquet(staging_path)

    def finish_rewrite(self, table: Table) -> None:
        """Complete the table's pending rewrite, if any. Call this before starting another."""
        staging_path = read_text_file(self.spark, self._rewrite_note(table))
        if staging_path:
            self.replace_partitions(
                table, self.spark.read.schema(table.read_schema).parquet(staging_path)
            )
            self.forget_rewrite(table)

    def forget_rewrite(self, table: Table) -> None:
        """Clear any pending rewrite without applying it. Call this before a full overwrite."""
        if read_text_file(self.spark, self._rewrite_note(table)):
            write_text_file(self.spark, self._rewrite_note(table), "")

    def _rewrite_note(self, table: Table) -> str:
        """Return the pointer file path, next to the table so it only applies to that location."""
        return f"{posixpath.dirname(self.path(table.name))}/_open_rewrites/{table.name}"


def to_storage_layout(table: Table, df: DataFrame) -> DataFrame:
    """Select the table's data and partition columns, then rebalance and sort if it is clustered."""
    projected_df = df.selectExpr(*table.stored_columns)
    if not table.clustering:
        return projected_df
    rebalanced_df = rebalance_for_write(
        projected_df, table.partition_names, table.clustering
    )
    return rebalanced_df.sortWithinPartitions(*table.partition_names, *table.clustering)

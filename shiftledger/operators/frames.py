"""Helpers for unioning DataFrames and for creating and collecting small ones."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

SMALL_RESULT_ROWS = 100_000


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def create_constant_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), struct_type.names), struct_type
    )


def few_rows(df: DataFrame, at_most: int = SMALL_RESULT_ROWS) -> list[Row]:
    """Collect a small result to the driver, raising ``ValueError`` above ``at_most`` rows."""
    rows = df.take(at_most + 1)
    if len(rows) > at_most:
        raise ValueError(
            f"expected at most {at_most} rows of ({', '.join(df.columns)})"
        )
    return rows


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

"""Rebalancing that limits partition size for steps that hold a whole partition in memory.

Fact rows compress to a few bytes each, so one file split can decompress to gigabytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.text import quoted
from shiftledger.operators.joins import fits_broadcast

# With up to 200 partitions, Spark streams shuffle output to disk instead of sorting it in memory.
# This need not grow with the data, since adaptive query execution splits oversized partitions.
STREAMED_PARTITIONS = 128
# A shuffle block cannot be split, and all of a task's rows may belong to one table partition.
SPLITS_PER_PARTITION = 32


def rebalance(df: DataFrame, *keys: Column) -> DataFrame:
    """Rebalance to the session's advisory partition size, colocating equal keys where they fit.

    A DataFrame small enough to broadcast fits in any task and is returned unchanged.
    """
    if fits_broadcast(df):
        return df
    key_columns = {f"_balance_{position}": key for position, key in enumerate(keys)}
    return (
        df.withColumns(key_columns)
        .hint("rebalance", STREAMED_PARTITIONS, *key_columns)
        .drop(*key_columns)
    )


def rebalance_for_write(
    df: DataFrame, partition_by: Sequence[str], colocate_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance before a partitioned write, in which each task sorts by the partition columns.

    Each table partition is salted with a hash of ``colocate_by``, or by default of all columns
    that are neither nested nor variants.
    """
    hash_columns = colocate_by or [
        name for name, sql_type in df.dtypes if _is_hashable_type(sql_type)
    ]
    salt = F.pmod(F.xxhash64(*map(quoted, hash_columns)), F.lit(SPLITS_PER_PARTITION))
    return rebalance(df, *(F.col(quoted(column)) for column in partition_by), salt)


def _is_hashable_type(sql_type: str) -> bool:
    """Return False for variants and nested types: Spark cannot hash maps or variants at any depth."""
    return "<" not in sql_type and sql_type != "variant"

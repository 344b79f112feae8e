"""Deduplication to one complete row per key, selected by an ordering column.

These operators use aggregations instead of windows. Map-side aggregation means each task shuffles
one row per key, regardless of the number of duplicates. Null keys are treated as equal.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import alias_columns
from shiftledger.functions.text import quoted


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, plus any named per-key aggregates."""
    return _deduplicate_by_key(
        df, keys, lambda row: F.min_by(row, order_by), aggregates
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, plus any named per-key aggregates."""
    return _deduplicate_by_key(
        df, keys, lambda row: F.max_by(row, order_by), aggregates
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    select_row: Callable[[Column], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    columns = [quoted(column) for column in df.columns if column not in aggregates]
    key_columns = [quoted(key) for key in keys]
    non_key_struct = F.struct(
        *(column for column in columns if column not in key_columns)
    )
    deduplicated_df = df.groupBy(*key_columns).agg(
        select_row(non_key_struct).alias("_row"), *alias_columns(aggregates)
    )
    return deduplicated_df.select(
        *(column if column in key_columns else f"_row.{column}" for column in columns),
        *aggregates,
    )

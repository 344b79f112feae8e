"""Row numbers and running totals in a global order, without a single-partition window.

Rows are range-partitioned, and each range's starting offset is computed from one summary row per
range.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.columns import ColumnOrName, alias_columns, null_to_zero
from shiftledger.operators.joins import broadcast_if_small
from shiftledger.operators.staging import materialize

Order = Sequence[ColumnOrName]

ID_BLOCK_BITS = 16


def number_rows(
    df: DataFrame, order_by: Order, output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``. ``order_by`` must define a total order."""
    sorted_df = _materialize_sorted_ranges(df, order_by)
    range_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_position")).collect()
    )
    offsets = _compute_range_offsets(
        {range_id: size for range_id, size, _ in range_stats}, start
    )
    for range_id, _, first_position in range_stats:
        offsets[range_id] -= first_position
    numbered_df = sorted_df.withColumn(
        output_column, F.col("_position") + F.get(F.lit(offsets), "_range")
    )
    return numbered_df.drop("_range", "_position")


def with_running_totals(df: DataFrame, order_by: Order, **exprs: Column) -> DataFrame:
    """Add a running total of each integer expression, up to and including the current row."""
    sorted_df = _materialize_sorted_ranges(df, order_by)
    sums = {name: F.sum(null_to_zero(expr)) for name, expr in exprs.items()}
    range_stats = sorted_df.groupBy("_range").agg(*alias_columns(sums)).collect()
    range_window = Window.partitionBy("_range").orderBy("_position")
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for name, total in sums.items():
        offsets = _compute_range_offsets(
            {row["_range"]: row[name] for row in range_stats}, 0
        )
        totals[name] = total.over(cumulative_window) + F.get(F.lit(offsets), "_range")
    return sorted_df.withColumns(totals).drop("_range", "_position")


def number_by_id(
    df: DataFrame, id_column: str, output_column: str, block_bits: int = ID_BLOCK_BITS
) -> DataFrame:
    """Add consecutive row numbers from 1, ordered by a unique id that may have gaps.

    Unlike ``number_rows``, this does not materialize the input. It partitions by fixed blocks of
    ``2 ** block_bits`` ids, which bounds their size regardless of the id distribution.
    """
    with_block_df = df.withColumn("_block", F.shiftright(id_column, block_bits))
    block_ends_df = with_running_totals(
        with_block_df.groupBy("_block").count(), ["_block"], end=F.col("count")
    )
    offsets_df = block_ends_df.select(
        "_block", (F.col("end") - F.col("count")).alias("_earlier")
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("_block").orderBy(id_column)
    )
    return (
        with_block_df.join(broadcast_if_small(offsets_df), "_block")
        .withColumn(output_column, F.col("_earlier") + block_row_number)
        .drop("_block", "_earlier")
    )


def _materialize_sorted_ranges(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort and materialize the rows, so that executor loss cannot change their range assignment."""
    position_columns = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_columns))


def _compute_range_offsets(totals: Mapping[int, int], start: int) -> list[int]:
    """Return each range's offset: ``start`` plus the totals of all preceding ranges."""
    ordered_totals = (
        totals.get(range_id, 0) for range_id in range(max(totals, default=0))
    )
    return list(itertools.accumulate(ordered_totals, initial=start))

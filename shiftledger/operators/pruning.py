"""Partition pruning to the dates in an incoming batch, even if they are many or non-contiguous."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.staging import materialize


def filter_by_dates(df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a separate semi join on each column of ``dates_df``, such as day or month.

    Dynamic partition pruning skips the partitions of other dates, and a min/max date filter skips
    row groups. The distinct dates are broadcast, since the calendar bounds their number.
    """
    date_counts_df = materialize(dates_df.groupBy(*dates_df.columns).count())
    min_max_exprs = (
        F.array(F.min(name), F.max(name)).cast("array<string>")
        for name in dates_df.columns
    )
    # Spark only applies dynamic partition pruning when this side of the join has a filter.
    distinct_dates_df = date_counts_df.filter(F.col("count") > 0)
    filtered_df = df
    for (name, sql_type), bounds in zip(
        dates_df.dtypes, date_counts_df.agg(*min_max_exprs).first()
    ):
        filtered_df = filtered_df.filter(
            F.col(name).between(*(F.lit(bound).cast(sql_type) for bound in bounds))
        )
        filtered_df = filtered_df.join(
            F.broadcast(distinct_dates_df.select(name)), name, "left_semi"
        )
    return filtered_df.select(*df.columns)

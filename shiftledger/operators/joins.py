"""Many-to-one joins that broadcast tables known to be small and otherwise salt hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import alias_columns
from shiftledger.functions.text import quoted
from shiftledger.operators.frames import create_constant_df, get_shuffle_partitions
from shiftledger.operators.staging import materialize

BROADCAST_LIMIT_SETTING = "spark.shiftledger.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024

# Salt buckets are sized so that this many fit in a shuffle task, which evens out the load.
# A key is hot if it exceeds one bucket, however small its share of the table.
SALT_BUCKETS_PER_TASK = 16
HOT_KEY_SAMPLE_FRACTION = 0.02
# Keys with fewer sampled rows than this may be sampling noise.
MIN_SAMPLED_ROWS = 3


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is within the broadcast limit.

    The estimate comes from file sizes, so the check does not trigger a job. It ignores reductions
    from filters and aggregations, so it errs on the side of a shuffle.
    """
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= int(limit)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the limit; otherwise return it unchanged."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that is unique on the join keys.

    Broadcasts the lookup table if it is within the limit, and otherwise uses ``salted_join``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left shuffle join that spreads each hot key across salt buckets.

    The key's lookup rows are replicated to each bucket. Exact duplicates share a bucket, which
    adaptive query execution splits further if it is too large.
    """
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    hot_keys = _find_hot_keys(df, keys, key_hash)
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)

    hot_keys_df = F.broadcast(
        create_constant_df(df.sparkSession, "_digest BIGINT, _pieces INT", hot_keys)
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.withColumn("_digest", key_hash).join(
            hot_keys_df, "_digest", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_digest", "_pieces")

    salted_df = add_salt(df, F.pmod(_salt_source(df, keys), num_buckets))
    salted_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, like a window but without moving a group to one task.

    The input is scanned twice, so it should be materialized. Rows with a null key get nulls.
    """
    aggregated_df = df.groupBy(*keys).agg(*alias_columns(aggregates))
    if not fits_broadcast(aggregated_df):
        # Materializing gives an accurate size, which is often small enough to broadcast.
        aggregated_df = materialize(aggregated_df)
    return lookup_join(df, aggregated_df, keys)


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], key_hash: Column
) -> list[tuple[int, int]]:
    """Return the hash and salt bucket count of each hot key, at most 16 keys per shuffle task.

    Counts are estimated from a sample. A poor estimate affects load balance, not the join result.
    """
    total_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df)
    sample_df = (
        df.select(*keys)
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .select(key_hash.alias("digest"))
    )
    frequent_keys_df = (
        sample_df.rollup("digest").count().filter(F.col("count") >= MIN_SAMPLED_ROWS)
    )
    counts = dict(
        frequent_keys_df.orderBy(F.desc("count"), "digest").take(total_buckets + 1)
    )
    bucket_size = counts.pop(None, 0) / total_buckets
    return [
        (key, math.ceil(count / bucket_size))
        for key, count in counts.items()
        if count > bucket_size
    ]


def _salt_source(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a hash of the non-key BIGINT (id) columns, or the partition id if there are none.

    Unlike a random salt, both are stable across task retries. Id columns are preferred because
    Spark cannot push filters down through an expression that uses the partition id.
    """
    id_columns = [
        name
        for name, sql_type in df.dtypes
        if sql_type == "bigint" and name not in keys
    ]
    return F.hash(*map(quoted, id_columns)) if id_columns else F.spark_partition_id()

"""Build the four dimensions: machine and date from records, shift and reason from plant rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.dates import calendar_attributes, parse_iso_date
from shiftledger.operators.dedup import first_per_key
from shiftledger.operators.frames import create_constant_df
from shiftledger.operators.ordering import number_rows
from shiftledger.rules import REASONS, SHIFTS
from shiftledger.schema import MACHINE_ATTRIBUTES, REASON, SHIFT


def with_surrogate_key(
    df: DataFrame, natural_key: Sequence[str], key_col: str, start: int = 1
) -> DataFrame:
    """Prepend a sequential surrogate key column, ordered by the natural key.

    Strings sort by code point, so 'M10' comes before 'M2'.
    """
    return number_rows(df, natural_key, key_col, start).select(key_col, *df.columns)


def aggregate_machine_attributes(
    records: DataFrame, order_col: str = "record_id"
) -> DataFrame:
    """Return each machine's distinct (name, type, rating) with its first and last ``order_col``.

    Nearly all records repeat the same attributes, so this hash aggregation leaves few rows to sort.
    """
    return (
        records.filter(F.isnotnull("machine_id"))
        .groupBy("machine_id", *MACHINE_ATTRIBUTES)
        .agg(F.min(order_col).alias("first_seen"), F.max(order_col).alias("last_seen"))
    )


def dim_machine(
    records: DataFrame, order_col: str = "record_id", start: int = 1
) -> DataFrame:
    """Build one row per machine ID from its first record. Surrogate keys begin at ``start``."""
    earliest_df = first_per_key(
        aggregate_machine_attributes(records, order_col), ["machine_id"], "first_seen"
    )
    machines = earliest_df.select("machine_id", *MACHINE_ATTRIBUTES)
    return with_surrogate_key(machines, ["machine_id"], "machine_sk", start)


def get_distinct_dates(records: DataFrame) -> DataFrame:
    """Return the distinct valid production dates. Gaps between them are not filled."""
    dates = (
        records.select("prod_date")
        .distinct()
        .select(parse_iso_date().alias("full_date"))
    )
    return dates.filter(F.isnotnull("full_date"))


def build_dim_date(records: DataFrame) -> DataFrame:
    """Build one row per production date, deriving attributes from the date, not source labels."""
    return get_distinct_dates(records).select(*calendar_attributes())


def dim_shift(spark: SparkSession) -> DataFrame:
    """Build the shift dimension from all plant shifts, whether or not records reference them."""
    return create_constant_df(spark, SHIFT.read_schema, SHIFTS)


def dim_downtime_reason(spark: SparkSession) -> DataFrame:
    """Build the downtime reason dimension. Key 0 represents a shift without downtime."""
    return create_constant_df(spark, REASON.read_schema, REASONS)

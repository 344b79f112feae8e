"""Surrogate key lookups for flat records. Lookups match exactly and retain unmatched rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.dates import date_key, parse_iso_date
from shiftledger.functions.records import has_all_measures, is_valid_machine
from shiftledger.operators.joins import lookup_join

# Maps each foreign key to its source column and the column that is null when the lookup fails.
# A full load derives the machine dimension from the records, so any machine id resolves.
KEY_SOURCES = {
    "date_key": ("prod_date", "full_date"),
    "machine_sk": ("machine_id", "machine_id"),
    "shift_sk": ("shift_name", "shift_sk"),
    "reason_sk": ("downtime_reason", "reason_sk"),
}

LOADED = "loaded"


def resolve_labels(
    records: DataFrame, shifts: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Add ``shift_sk``, ``reason_sk``, ``full_date`` and ``date_key``, null where unresolved."""
    shift_keys = shifts.select("shift_name", "shift_sk")
    reason_keys = reasons.select(
        F.col("reason_name").alias("downtime_reason"), "reason_sk"
    )
    dated_df = records.withColumn("full_date", parse_iso_date())
    joined_df = lookup_join(
        lookup_join(dated_df, shift_keys, ["shift_name"]),
        reason_keys,
        ["downtime_reason"],
    )
    return joined_df.withColumn("date_key", date_key())


def fk_lookup(
    records: DataFrame, machines: DataFrame, shifts: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Add all four foreign keys, null where unresolved."""
    joined_df = lookup_join(
        records, machines.select("machine_id", "machine_sk"), ["machine_id"]
    )
    return resolve_labels(joined_df, shifts, reasons)


def with_load_outcome(
    records: DataFrame, shifts: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Resolve the labels and add ``outcome``: 'loaded', or the first applicable rejection reason.

    Duplicate keys and implausible values are not rejected. They are loaded into the warehouse and
    reported in the data profile.
    """
    outcome = (
        F.when(F.isnull("full_date"), "bad_date")
        .when(~is_valid_machine(), "bad_machine")
        .when(F.isnull("shift_sk"), "bad_shift")
        .when(F.isnull("reason_sk"), "bad_reason")
        .when(~has_all_measures(), "null_measure")
        .otherwise(LOADED)
    )
    return resolve_labels(records, shifts, reasons).withColumn("outcome", outcome)


def is_loadable() -> Column:
    """Return true for records that ``with_load_outcome`` did not reject."""
    return F.col("outcome") == LOADED


def split_loadable(
    records: DataFrame, shifts: DataFrame, reasons: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split records into loadable and rejected rows, adding ``outcome`` to the rejected rows."""
    validated_df = with_load_outcome(records, shifts, reasons).select(
        *records.columns, "outcome"
    )
    return validated_df.filter(is_loadable()).drop("outcome"), validated_df.filter(
        ~is_loadable()
    )

"""Split flat records into four dimensions and a fact table of keys and additive measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.keys import fk_lookup
from shiftledger.operators.concurrency import run_concurrently
from shiftledger.operators.dedup import first_per_key
from shiftledger.operators.ordering import number_by_id
from shiftledger.operators.staging import materialize
from shiftledger.quality.gates import check_foreign_key_nulls, require_passed
from shiftledger.schema import (
    BUSINESS_KEY,
    DATE,
    FACT,
    MACHINE,
    MEASURES,
    REASON,
    SHIFT,
)
from shiftledger.star import Star
from shiftledger.warehouse.dimensions import build_dim_date, dim_machine


def deduplicate_records(records: DataFrame, order_col: str = "record_id") -> DataFrame:
    """Return the first record per date, machine and shift, with the key's count in ``copies``."""
    return first_per_key(records, BUSINESS_KEY, order_col, copies=F.count("*"))


def with_fact_key(records: DataFrame, order_col: str = "record_id") -> DataFrame:
    """Add a sequential ``fact_sk`` starting at 1, ordered by the unique ID ``order_col``."""
    return number_by_id(records, order_col, "fact_sk")


def rename_measures(records: DataFrame) -> DataFrame:
    """Rename the six measure columns to their fact table names."""
    return records.withColumnsRenamed(
        {field: measure for measure, field in MEASURES.items()}
    )


def select_fact_columns(keyed_df: DataFrame) -> DataFrame:
    """Select the fact table's five keys and six measures, excluding labels and ratios."""
    return rename_measures(keyed_df).select(*FACT.columns)


def derive_dimensions(
    records: DataFrame,
    shifts: DataFrame,
    reasons: DataFrame,
    order_col: str = "record_id",
) -> Star:
    """Build the dimensions for the records and return them as a ``Star`` with no fact table."""
    machines, dates = run_concurrently(
        records.sparkSession,
        lambda: dim_machine(records, order_col),
        lambda: materialize(build_dim_date(records)),
    )
    return Star.of({MACHINE: machines, SHIFT: shifts, REASON: reasons, DATE: dates})


def with_facts(dimensions: Star, numbered_df: DataFrame) -> Star:
    """Add a fact table with one row per record. The records must already have a ``fact_sk``."""
    keyed_df = fk_lookup(
        numbered_df, dimensions.machines, dimensions.shifts, dimensions.reasons
    )
    return dimensions.replacing(FACT, select_fact_columns(keyed_df))


def build_star(
    records: DataFrame,
    shifts: DataFrame,
    reasons: DataFrame,
    order_col: str = "record_id",
    gate: bool = True,
    drop_duplicates: bool = False,
) -> Star:
    """Build a star schema from flat records, ordered by the unique ID ``order_col``.

    If ``gate`` is set, unresolved foreign keys raise ``CheckFailed``; otherwise they are left null
    in the fact table. Duplicate business keys are kept unless ``drop_duplicates`` is set.
    """
    if drop_duplicates:
        records = materialize(deduplicate_records(records, order_col))
    if gate:
        require_passed(
            check_foreign_key_nulls(records, shifts, reasons, order_col),
            "unresolved foreign keys",
        )
    dimensions, numbered_df = run_concurrently(
        records.sparkSession,
        lambda: derive_dimensions(records, shifts, reasons, order_col),
        lambda: with_fact_key(records, order_col),
    )
    return with_facts(dimensions, numbered_df)

"""The star schema as a set of DataFrames, with helpers to join facts to dimensions."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.joins import lookup_join
from shiftledger.operators.pruning import filter_by_dates
from shiftledger.schema import (
    DATE,
    DIMENSIONS,
    FACT,
    MACHINE,
    MACHINE_ATTRIBUTES,
    MEASURES,
    REASON,
    SHIFT,
    Table,
)

WIDE_TABLE = "oee_wide"
(MONTH,) = FACT.partitions


class Star:
    """The fact table and its four dimensions, each loaded lazily on first access."""

    def __init__(self, load_table: Callable[[Table], DataFrame]):
        self._open = functools.cache(load_table)

    @classmethod
    def of(cls, tables: Mapping[Table, DataFrame]) -> Star:
        """Create a star schema from existing DataFrames."""
        return cls(tables.__getitem__)

    def replacing(self, table: Table, df: DataFrame) -> Star:
        """Return a copy of this star schema with one table replaced by ``df``."""
        return Star(
            lambda requested: df if requested is table else self._open(requested)
        )

    def __getitem__(self, table: Table) -> DataFrame:
        return (
            self._open(table).drop(MONTH.name) if table is FACT else self._open(table)
        )

    @property
    def facts(self) -> DataFrame:
        return self[FACT]

    @property
    def facts_with_month(self) -> DataFrame:
        """The facts with ``month_key``, which enables partition pruning on a persisted table."""
        facts = self._open(FACT)
        if MONTH.name in facts.columns:
            return facts
        return facts.withColumn(MONTH.name, F.expr(MONTH.expression))

    @property
    def machines(self) -> DataFrame:
        return self[MACHINE]

    @property
    def shifts(self) -> DataFrame:
        return self[SHIFT]

    @property
    def reasons(self) -> DataFrame:
        return self[REASON]

    @property
    def dates(self) -> DataFrame:
        return self[DATE]


def star_join(star: Star, dimensions: Iterable[Table] = DIMENSIONS) -> DataFrame:
    """Inner join the fact table to the given dimensions, dropping orphaned facts."""
    return _join_dimensions(star.facts, star, dimensions)


def filter_facts_by_date(star: Star, dates_df: DataFrame) -> DataFrame:
    """Return facts matching a ``date_key`` in ``dates_df``, pruning other month partitions."""
    date_keys = dates_df.select(F.expr(MONTH.expression).alias(MONTH.name), "date_key")
    return filter_by_dates(star.facts_with_month, date_keys).drop(MONTH.name)


def filter_machines(star: Star, machine_ids: Iterable[str] | DataFrame | None) -> Star:
    """Restrict the star schema to the given machines, filtering facts at read time.

    None or an empty list keeps all machines. Prefer a DataFrame for a large set of IDs.
    """
    if isinstance(machine_ids, DataFrame):
        ids_df = machine_ids.select("machine_id").distinct()
        machines = lookup_join(star.machines, ids_df, ["machine_id"], "left_semi")
        facts = lookup_join(
            star.facts, machines.select("machine_sk"), ["machine_sk"], "left_semi"
        )
    elif selected_ids := list(machine_ids or ()):
        machines = star.machines.filter(F.col("machine_id").isin(selected_ids))
        surrogate_keys = [key for (key,) in machines.select("machine_sk").collect()]
        facts = star.facts.filter(F.col("machine_sk").isin(surrogate_keys))
    else:
        return star
    return star.replacing(MACHINE, machines).replacing(FACT, facts)


def denormalize_facts(star: Star) -> DataFrame:
    """Replace foreign keys with dimension attributes so analysts can query facts without joins."""
    return _join_dimensions(star.facts_with_month, star, DIMENSIONS).select(
        "fact_sk",
        "full_date",
        "machine_id",
        *MACHINE_ATTRIBUTES,
        "shift_name",
        "reason_name",
        "reason_category",
        "controllable",
        *MEASURES,
        MONTH.name,
    )


def register_views(star: Star, wide_df: DataFrame) -> None:
    """Register the five star schema tables and the wide table as temporary views."""
    wide_df.createOrReplaceTempView(WIDE_TABLE)
    star.facts_with_month.createOrReplaceTempView(FACT.name)
    for table in DIMENSIONS:
        star[table].createOrReplaceTempView(table.name)


def _join_dimensions(
    facts: DataFrame, star: Star, dimensions: Iterable[Table]
) -> DataFrame:
    for dimension in dimensions:
        facts = lookup_join(facts, star[dimension], [dimension.primary_key], "inner")
    return facts

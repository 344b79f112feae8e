"""Aggregate additive fact measures at any grain. Most analyses build on these totals.

The machine dimension grows with the plant, and facts can be heavily skewed by machine. Facts are
therefore pre-aggregated by machine key before joining that dimension. The join then shuffles only
totals, whose row count does not depend on how busy a machine is, and a per-machine window is
bounded by the number of calendar periods.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shiftledger.functions.measures import (
    is_breakdown,
    downtime_where,
    oee_pct,
    run_time_ratio,
)
from shiftledger.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from shiftledger.schema import DATE, MACHINE, MEASURES, REASON, SHIFT, Table
from shiftledger.star import Star, star_join

ADDITIVE_COLUMNS = (
    "facts",
    *MEASURES,
    "breakdown_min",
    "capacity_units",
    "ideal_output",
)

# Derived period start dates that can be grouped by like date dimension columns.
PERIODS = {"month_start": "month", "week_start": "week"}

# Grouping by numeric keys is much cheaper than by strings, so join these names after aggregating.
_DEFERRED_DIMENSIONS = {"shift_name": SHIFT, "reason_name": REASON}


def measure_totals(
    star: Star,
    group_by: Sequence[str] = (),
    matching: Collection[Table] = (),
    **terms: Column,
) -> DataFrame:
    """Sum facts for known machines by dimension attributes, or plant-wide if none are given.

    Facts must also match the dimensions referenced by ``group_by`` and those in ``matching``. The
    result contains the ``ADDITIVE_COLUMNS`` and the sum of each expression in ``terms``. Terms may
    reference attributes of the ``matching`` dimensions, as ``breakdown_min`` does with the reason.
    Grouping by ``machine_id`` also includes the other machine attributes.
    """
    deferred_dimensions = [
        _DEFERRED_DIMENSIONS[column]
        for column in group_by
        if column in _DEFERRED_DIMENSIONS
    ]
    grain = [column for column in group_by if column not in _DEFERRED_DIMENSIONS]
    grain += [
        table.primary_key
        for table in deferred_dimensions
        if table.primary_key not in grain
    ]
    totals = _sum_facts(
        _join_dimensions(star, grain, matching), star.machines, grain, terms
    )
    for table in deferred_dimensions:
        lookup_df = star[table].select(table.primary_key, *table.natural_key)
        totals = lookup_join(totals, lookup_df, [table.primary_key], "inner")
    return totals


def roll_up(
    totals: DataFrame, group_by: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Roll totals up to a coarser grain, summing ``ADDITIVE_COLUMNS`` and ``extra_columns``."""
    sum_columns = [
        column
        for column in totals.columns
        if column in (*ADDITIVE_COLUMNS, *extra_columns)
    ]
    return totals.groupBy(*group_by).sum(*sum_columns).toDF(*group_by, *sum_columns)


def daily_totals(
    star: Star, matching: Collection[Table] = (), **terms: Column
) -> DataFrame:
    """Compute totals and ``oee_pct`` for each machine and date with facts."""
    daily_df = measure_totals(star, ["machine_id", "full_date"], matching, **terms)
    return daily_df.withColumns(
        {"day_no": F.unix_date("full_date"), "oee_pct": oee_pct(F.col)}
    )


def machine_day_window() -> WindowSpec:
    """Return a per-machine window over ``daily_totals``, with range offsets in calendar days."""
    return Window.partitionBy("machine_sk").orderBy("day_no")


def _join_dimensions(
    star: Star, grain: Sequence[str], matching: Collection[Table]
) -> DataFrame:
    """Join the facts to the small dimensions required by ``grain`` or ``matching``."""
    attributes = set(grain) - set(star.facts.columns)
    periods = {
        name: F.trunc("full_date", PERIODS[name]) for name in grain if name in PERIODS
    }
    if periods:
        star = star.replacing(DATE, star.dates.withColumns(periods))
        attributes.add("full_date")
    required_dimensions = [
        table
        for table in (SHIFT, REASON, DATE)
        if table in matching or attributes.intersection(table.columns)
    ]
    return star_join(star, required_dimensions)


def _sum_facts(
    facts_df: DataFrame,
    machines_df: DataFrame,
    grain: Sequence[str],
    terms: Mapping[str, Column],
) -> DataFrame:
    terms = {"facts": F.lit(1), **terms}
    if "reason_name" in facts_df.columns:
        terms["breakdown_min"] = downtime_where(is_breakdown())
    measures_df = facts_df.withColumns({**terms, "run_share": run_time_ratio()})

    # Above machine grain, a broadcast join lets each task aggregate directly to the final grain.
    is_machine_grain = "machine_id" in grain
    if is_machine_grain or not fits_broadcast(machines_df):
        group_keys = [
            "machine_sk",
            *(column for column in grain if column not in MACHINE.columns),
        ]
        measures_df = roll_up(measures_df, group_keys, *terms, "run_share")
    max_output = F.col("theoretical_max_output")
    joined_df = measures_df.join(
        broadcast_if_small(machines_df), "machine_sk"
    ).withColumns(
        {
            "capacity_units": max_output * F.col("facts"),
            "ideal_output": max_output * F.col("run_share"),
        }
    )
    return joined_df if is_machine_grain else roll_up(joined_df, grain, *terms)

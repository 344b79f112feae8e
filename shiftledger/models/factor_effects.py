"""Estimate the fixed effects of machine, shift, weekday and month on OEE by exact least squares.

There is one effect per machine, but only a few dozen calendar effects. The machine effects are
therefore absorbed (Frisch-Waugh-Lovell): Spark aggregates the facts into normal equations over the
calendar levels only, that small system is solved directly, and each machine's effect is recovered
from its own totals. No iteration is needed, and the data collected to the driver does not grow
with the number of machines.
"""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shiftledger.analytics.totals import measure_totals, roll_up
from shiftledger.functions.measures import percent
from shiftledger.operators.frames import create_constant_df, few_rows, union
from shiftledger.operators.staging import materialize
from shiftledger.schema import FACT, MACHINE
from shiftledger.star import Star

_FACTORS = {"shift": "shift_name", "weekday": "weekday_name", "month": "month_start"}
_EFFECTS_SCHEMA = """
    factor STRING, level_name STRING, facts BIGINT, raw_oee_pct DOUBLE, adjusted_oee_pct DOUBLE"""
_RANK_TOLERANCE = 1e-11

Level = tuple[str, str | datetime.date]


def estimate_oee_factor_effects(star: Star) -> DataFrame:
    """Return each level's raw mean OEE and its adjusted mean, holding other factors at average."""
    factor_totals = materialize(_aggregate_by_factors(star))
    calendar_totals = few_rows(
        roll_up(factor_totals, list(_FACTORS.values()), "oee_sum")
    )
    if not calendar_totals:
        return create_constant_df(factor_totals.sparkSession, _EFFECTS_SCHEMA, [])
    levels = sorted(
        {
            (factor, row[column])
            for row in calendar_totals
            for factor, column in _FACTORS.items()
        }
    )
    machine_totals = materialize(_count_levels_by_machine(factor_totals, levels))

    gram_matrix, oee_sums = _compute_cross_products(calendar_totals, levels)
    fact_counts = gram_matrix.diagonal()
    grand_mean = oee_sums.sum() / fact_counts.sum()
    between_gram, between_oee_sums = _compute_between_machine_cross_products(
        machine_totals, len(levels)
    )
    effects = _center_effects(
        _solve_normal_equations(
            gram_matrix - between_gram, oee_sums - between_oee_sums, fact_counts
        ),
        levels,
        fact_counts,
    )

    calendar_rows = [
        (factor, _format_level(level), int(count), total / count, grand_mean + effect)
        for (factor, level), count, total, effect in zip(
            levels, fact_counts, oee_sums, effects
        )
    ]
    calendar_contributions = F.zip_with(
        "mix", F.lit(effects.tolist()), lambda count, effect: count * effect
    )
    adjusted_oee_sum = F.reduce(
        calendar_contributions, "oee_sum", lambda acc, x: acc - x
    )
    machine_rows = machine_totals.select(
        F.lit("machine").alias("factor"),
        F.col("machine_id").alias("level_name"),
        "facts",
        (F.col("oee_sum") / F.col("facts")).alias("raw_oee_pct"),
        (adjusted_oee_sum / F.col("facts")).alias("adjusted_oee_pct"),
    )
    return union(
        [
            machine_rows,
            create_constant_df(
                factor_totals.sparkSession, _EFFECTS_SCHEMA, calendar_rows
            ),
        ]
    )


def _format_level(level: str | datetime.date) -> str:
    return (
        f"{level.year:04}-{level.month:02}"
        if isinstance(level, datetime.date)
        else level
    )


def _aggregate_by_factors(star: Star) -> DataFrame:
    """Return the fact count and OEE sum for each combination of the four factors."""
    star = star.replacing(FACT, star.facts.filter(F.col("planned_time_min") > 0))
    star = star.replacing(
        MACHINE, star.machines.filter(F.col("theoretical_max_output") > 0)
    )
    grain = ["machine_id", *_FACTORS.values()]
    oee_sum = percent("good_units", "theoretical_max_output")
    return measure_totals(star, grain).select(*grain, "facts", oee_sum.alias("oee_sum"))


def _count_levels_by_machine(
    factor_totals: DataFrame, levels: list[Level]
) -> DataFrame:
    """Return each machine's totals, with its fact count per calendar level in ``mix``."""

    def count_facts(factor: str, level: str | datetime.date) -> Column:
        return F.sum(
            F.when(F.col(_FACTORS[factor]) == level, F.col("facts")).otherwise(0)
        )

    return factor_totals.groupBy("machine_id").agg(
        F.sum("facts").alias("facts"),
        F.sum("oee_sum").alias("oee_sum"),
        F.array(*(count_facts(*level) for level in levels)).alias("mix"),
    )


def _compute_cross_products(
    calendar_totals: list[Row], levels: list[Level]
) -> tuple[np.ndarray, np.ndarray]:
    """Return X'X (the fact count per pair of levels) and X'y (the OEE sum per level)."""
    design = np.array(
        [
            [row[_FACTORS[factor]] == name for factor, name in levels]
            for row in calendar_totals
        ],
        dtype=float,
    )
    fact_counts = np.array([row.facts for row in calendar_totals])
    return (design.T * fact_counts) @ design, design.T @ np.array(
        [row.oee_sum for row in calendar_totals]
    )


def _compute_between_machine_cross_products(
    machine_totals: DataFrame, n_levels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the component of ``_compute_cross_products`` explained by the per-machine means."""
    level_fraction = F.col("worked") / F.col("facts")
    per_level = (
        machine_totals.select("*", F.posexplode("mix").alias("level", "worked"))
        .groupBy("level")
        .agg(
            F.array(
                *(F.sum(level_fraction * F.get("mix", i)) for i in range(n_levels))
            ).alias("shared"),
            F.sum(level_fraction * F.col("oee_sum")).alias("oee"),
        )
    )
    rows = sorted(few_rows(per_level))
    return np.array([row.shared for row in rows]), np.array([row.oee for row in rows])


def _solve_normal_equations(
    gram_matrix: np.ndarray, rhs: np.ndarray, fact_counts: np.ndarray
) -> np.ndarray:
    """Solve the normal equations by pseudoinverse, leaving unidentifiable components at zero."""
    scale = np.sqrt(fact_counts)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix / np.outer(scale, scale))
    is_identifiable = eigenvalues > _RANK_TOLERANCE
    coefficients = (
        eigenvectors[:, is_identifiable].T
        @ (rhs / scale)
        / eigenvalues[is_identifiable]
    )
    return eigenvectors[:, is_identifiable] @ coefficients / scale


def _center_effects(
    effects: np.ndarray, levels: list[Level], fact_counts: np.ndarray
) -> np.ndarray:
    """Center each factor's effects so that their mean, weighted by fact count, is zero."""
    centered = effects.copy()
    for factor in _FACTORS:
        mask = np.array([name == factor for name, _ in levels])
        centered[mask] -= np.average(effects[mask], weights=fact_counts[mask])
    return centered

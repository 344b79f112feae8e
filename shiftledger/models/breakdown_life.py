"""Fit a Weibull distribution to the run hours between breakdowns, per machine type.

A shape above 1 indicates wear-out failures, which makes fixed-interval maintenance worthwhile.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shiftledger.analytics.maintenance import preceding_days_window
from shiftledger.analytics.schedule import collect_sorted_shifts
from shiftledger.analytics.totals import daily_totals
from shiftledger.functions.columns import explode_rows, null_to_zero
from shiftledger.functions.measures import is_breakdown
from shiftledger.operators.frames import create_constant_df, few_rows
from shiftledger.operators.joins import lookup_join
from shiftledger.operators.staging import materialize, scratch_scope
from shiftledger.schema import REASON, SHIFT
from shiftledger.star import Star

_FIT_SCHEMA = """
    machine_type STRING, failed_lives BIGINT, censored_lives BIGINT,
    shape DOUBLE, scale_hours DOUBLE"""
_TOLERANCE = 1e-9
_MAX_STEP_SIZE = 2.0


def compute_machine_lifetimes(star: Star) -> DataFrame:
    """Return ``run_min`` from each breakdown to the next, or to the end of data if not ``failed``.

    Time before a machine's first breakdown has no known start and is excluded. Shifts are pivoted
    into columns until after the window over days, which cuts the rows to sort to a third.
    """
    shifts = collect_sorted_shifts(star.shifts)
    if not shifts:
        raise ValueError("lives are counted in shifts, but there are none")
    measures, run_times, failure_flags = {}, [], []
    for index, shift in enumerate(shifts):
        in_shift = F.col("shift_sk") == shift.shift_sk
        measures[f"run_{index}"] = F.when(in_shift, F.col("run_time_min"))
        measures[f"breakdowns_{index}"] = (in_shift & is_breakdown()).cast("int")
        run_times.append(F.col(f"run_{index}"))
        failure_flags.append(F.least(f"breakdowns_{index}", F.lit(1)))
    lifetime_ids = itertools.accumulate(
        failure_flags, initial=F.col("earlier_failures")
    )
    shift_rows = explode_rows(
        {"life_no": lifetime_id, "run_min": run_time, "failed": failure_flag == 1}
        for lifetime_id, run_time, failure_flag in zip(
            lifetime_ids, run_times, failure_flags
        )
    )
    return (
        daily_totals(star, matching=[SHIFT, REASON], **measures)
        .withColumn(
            "earlier_failures",
            null_to_zero(F.sum(sum(failure_flags)).over(preceding_days_window())),
        )
        .select("machine_sk", "machine_type", shift_rows)
        .groupBy("machine_sk", "machine_type", "life_no")
        .agg(F.sum("run_min").alias("run_min"), F.bool_or("failed").alias("failed"))
        .filter((F.col("life_no") > 0) & (F.col("run_min") > 0))
    )


def fit_breakdown_lifetimes(star: Star) -> DataFrame:
    """Return the maximum-likelihood shape and scale per type, right-censoring ongoing lifetimes."""
    return fit_weibull(compute_machine_lifetimes(star))


@scratch_scope()
def fit_weibull(lives: DataFrame) -> DataFrame:
    """Fit each machine type's lifetimes. Fewer than two distinct failure times give null estimates.

    The likelihood depends only on the number of lifetimes of each duration, so those counts are
    materialized once. Each Newton iteration is then a single aggregation across all machine types.
    """
    duration_counts = materialize(
        lives.groupBy("machine_type", "run_min").agg(
            F.count("*").alias("lives"), F.count_if("failed").alias("failed")
        )
    )
    type_totals = duration_counts.groupBy("machine_type").agg(
        F.sum("failed").alias("failed"),
        F.sum(F.col("lives") - F.col("failed")).alias("censored"),
        F.count_if(F.col("failed") > 0).alias("failed_lengths"),
        F.max("run_min").alias("longest_min"),
    )
    type_rows = few_rows(type_totals)
    solvers = {
        row.machine_type: _WeibullShapeSolver(row)
        for row in type_rows
        if row.failed_lengths >= 2
    }
    estimates = {}
    while solvers:
        for moments in _compute_weighted_moments(duration_counts, solvers):
            estimate = solvers[moments.machine_type].advance(moments)
            if estimate:
                estimates[moments.machine_type] = estimate
                del solvers[moments.machine_type]
    fits = [
        (
            row.machine_type,
            row.failed,
            row.censored,
            *estimates.get(row.machine_type, (None, None)),
        )
        for row in type_rows
    ]
    return create_constant_df(lives.sparkSession, _FIT_SCHEMA, fits)


@dataclass
class _WeibullShapeSolver:
    """Solves for one machine type's log shape by Newton's method, with a bisection fallback."""

    totals: Row
    log_shape: float = 0.0
    low: float = -30.0
    high: float = 30.0

    def advance(self, moments: Row) -> tuple[float, float] | None:
        """Return the shape and the scale in hours if converged; otherwise take one step."""
        shape = math.exp(self.log_shape)
        # The profile log-likelihood gradient decreases as the shape grows, and is zero at the MLE.
        gradient = 1 / shape + moments.mean_failed_log - moments.mean_log
        step = gradient / (1 / shape + shape * moments.log_variance)
        if min(abs(step), self.high - self.low) < _TOLERANCE:
            relative_scale = (moments.exposure / self.totals.failed) ** (1 / shape)
            return shape, relative_scale * self.totals.longest_min / 60
        if gradient > 0:
            self.low = self.log_shape
        else:
            self.high = self.log_shape
        self.log_shape += math.copysign(min(abs(step), _MAX_STEP_SIZE), step)
        if not self.low < self.log_shape < self.high:
            self.log_shape = (self.low + self.high) / 2
        return None


def _compute_weighted_moments(
    duration_counts: DataFrame, solvers: dict[str, _WeibullShapeSolver]
) -> list[Row]:
    """Compute log-duration moments per type, weighted by duration raised to the current shape."""
    current_params = create_constant_df(
        duration_counts.sparkSession,
        "machine_type STRING, longest_min BIGINT, shape DOUBLE",
        [
            (name, solver.totals.longest_min, math.exp(solver.log_shape))
            for name, solver in solvers.items()
        ],
    )
    # Normalize by the longest duration to avoid overflow when exponentiating.
    log_duration = F.log(F.col("run_min") / F.col("longest_min"))
    weight = F.col("lives") * F.exp(F.col("shape") * log_duration)
    mean_log = F.sum(weight * log_duration) / F.sum(weight)
    return few_rows(
        lookup_join(duration_counts, current_params, ["machine_type"], "inner")
        .groupBy("machine_type")
        .agg(
            F.sum(weight).alias("exposure"),
            mean_log.alias("mean_log"),
            (F.sum(weight * log_duration**2) / F.sum(weight) - mean_log**2).alias(
                "log_variance"
            ),
            (F.sum(F.col("failed") * log_duration) / F.sum("failed")).alias(
                "mean_failed_log"
            ),
        )
    )

"""Overall equipment effectiveness (OEE) measures (Nakajima, *Introduction to TPM*, 1988).

Ratios are non-additive, so each is computed as a ratio of sums at the requested grain. By default a
measure is an aggregate expression for use in ``agg``. Pass ``aggregator`` to change how columns are
summed: ``F.col`` for pre-aggregated rows, ``sum_over`` for a window, or ``sum_where`` for a
conditional sum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from shiftledger.functions.columns import ColumnOrName
from shiftledger.rules import (
    BREAKDOWN,
    CRITICAL_UNPLANNED_PCT,
    GREEN_ABOVE,
    HIGH_UNPLANNED_PCT,
    MAINTENANCE,
    NO_DOWNTIME,
    RED_BELOW,
    WORLD_CLASS_OEE,
)

MeasureAggregator = Callable[[str], Column]

OEE_INPUTS = ("planned_time_min", "run_time_min", "good_units", "ideal_output")

_COMPARISON_DECIMALS = 4
_ROUNDING_TOLERANCE = 0.5 * 10**-_COMPARISON_DECIMALS


def sum_over(window: WindowSpec) -> MeasureAggregator:
    """Return an aggregator that sums a column over a window frame."""
    return lambda column: F.sum(column).over(window)


def sum_where(condition: Column) -> MeasureAggregator:
    """Return an aggregator that sums a column over the rows matching a condition."""
    return lambda column: F.sum(F.when(condition, F.col(column)))


def is_breakdown() -> Column:
    """Return true where ``reason_name`` is an unplanned breakdown."""
    return F.col("reason_name") == BREAKDOWN


def is_maintenance() -> Column:
    """Return true where ``reason_name`` is planned maintenance."""
    return F.col("reason_name") == MAINTENANCE


def is_stop() -> Column:
    """Return true where ``reason_name`` is a downtime reason, not the ``NO_DOWNTIME`` sentinel."""
    return F.col("reason_name") != NO_DOWNTIME


def downtime_where(condition: Column) -> Column:
    """Return ``downtime_min`` where the condition is true, otherwise zero."""
    return F.when(condition, F.col("downtime_min")).otherwise(0)


def run_time_ratio() -> Column:
    """Return a shift's ratio of run time to planned time; zero if planned time is zero."""
    planned_time = F.col("planned_time_min")
    return F.when(planned_time == 0, 0.0).otherwise(
        F.col("run_time_min") / planned_time
    )


def ideal_output() -> Column:
    """Return a machine's theoretical output for its run time in one shift."""
    return F.col("theoretical_max_output") * run_time_ratio()


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``; null if the denominator is zero."""
    return F.try_divide(
        100.0 * (F.col(numerator) if isinstance(numerator, str) else numerator),
        denominator,
    )


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to four decimals so that floating-point error does not affect ranks or labels."""
    return F.round(value, _COMPARISON_DECIMALS)


def is_above(value: Column, threshold: float) -> Column:
    """Check ``round_for_comparison(value) > threshold`` without the cost of decimal rounding."""
    return value >= threshold + _ROUNDING_TOLERANCE


def is_below(value: Column, threshold: float) -> Column:
    """Check ``round_for_comparison(value) < threshold`` without the cost of decimal rounding."""
    return value < threshold - _ROUNDING_TOLERANCE


def availability_pct(aggregator: MeasureAggregator = F.sum) -> Column:
    """Return run time as a percentage of planned time."""
    return percent(aggregator("run_time_min"), aggregator("planned_time_min"))


def performance_pct(aggregator: MeasureAggregator = F.sum) -> Column:
    """Return actual output as a percentage of ideal output, not capped at 100."""
    return percent(aggregator("actual_output"), aggregator("ideal_output"))


def quality_pct(aggregator: MeasureAggregator = F.sum) -> Column:
    """Return good units as a percentage of actual output."""
    return percent(aggregator("good_units"), aggregator("actual_output"))


def oee_pct(aggregator: MeasureAggregator = F.sum) -> Column:
    """Return availability * performance * quality; 0 for zero good units, even with no run time."""
    good_units = aggregator("good_units")
    good_to_ideal_ratio = F.try_divide(good_units, aggregator("ideal_output"))
    return F.when(good_units == 0, 0.0).otherwise(
        availability_pct(aggregator) * good_to_ideal_ratio
    )


def defect_rate_pct(aggregator: MeasureAggregator = F.sum) -> Column:
    """Return defective units as a percentage of actual output."""
    return percent(aggregator("defective_units"), aggregator("actual_output"))


def downtime_hours(aggregator: MeasureAggregator = F.sum) -> Column:
    """Return downtime in hours."""
    return aggregator("downtime_min") / 60


def unplanned_downtime_pct(aggregator: MeasureAggregator = F.sum) -> Column:
    """Return breakdown minutes as a percentage of total downtime."""
    return percent(aggregator("breakdown_min"), aggregator("downtime_min"))


def oee_components(aggregator: MeasureAggregator = F.sum) -> dict[str, Column]:
    """Return the three OEE components, keyed by their standard column names."""
    return {
        "availability_pct": availability_pct(aggregator),
        "performance_pct": performance_pct(aggregator),
        "quality_pct": quality_pct(aggregator),
    }


def world_class_gap(oee: Column, target: float = WORLD_CLASS_OEE) -> Column:
    """Return the target minus OEE, in percentage points."""
    return target - oee


def oee_band(oee_column: str = "oee_pct") -> Column:
    """Classify OEE as Red, Yellow or Green; null if OEE is null."""
    value = F.col(oee_column)
    return (
        F.when(is_below(value, RED_BELOW), "Red")
        .when(is_above(value, GREEN_ABOVE), "Green")
        .when(value.isNotNull(), "Yellow")
    )


def breakdown_severity(
    pct_column: str = "unplanned_pct",
    critical_threshold: float = CRITICAL_UNPLANNED_PCT,
    high_threshold: float = HIGH_UNPLANNED_PCT,
) -> Column:
    """Classify an unplanned downtime percentage by severity; null if the percentage is null."""
    if high_threshold > critical_threshold:
        raise ValueError(
            f"the high cut-off {high_threshold} lies above the critical one {critical_threshold}"
        )
    value = F.col(pct_column)
    return (
        F.when(value >= critical_threshold, "CRITICAL")
        .when(value >= high_threshold, "HIGH")
        .when(value < high_threshold, "MODERATE")
    )

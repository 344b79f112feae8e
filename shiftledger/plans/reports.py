"""Jobs that analyse effectiveness, downtime, maintenance and the schedule."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics import (
    alarms,
    benchmarks,
    downtime,
    effectiveness,
    maintenance,
    schedule,
    shifts,
    signals,
    totals,
    trends,
)
from shiftledger.schema import REASON, RECORDS, SELECTIONS, SIGNALS
from shiftledger.sources.namespace import Namespace
from shiftledger.sources.tables import read_star, read_table


def measure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each machine's additive measures, from which all ratios are derived."""
    machine_totals = totals.measure_totals(
        read_star(spark, data_dir), ["machine_id"], matching=[REASON]
    )
    return machine_totals.select("machine_id", *totals.ADDITIVE_COLUMNS)


def machine_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all measures per machine."""
    return effectiveness.machine_measures(read_star(spark, data_dir))


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all measures by machine type, shift and month, with subtotals.

    Ratios are non-additive and cannot be rolled up downstream, so they are computed per subtotal.
    """
    return effectiveness.measure_cube(read_star(spark, data_dir))


def oee_pooled_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine's pooled OEE with the unweighted mean over its shifts.

    Both are commonly called average OEE, but they diverge when planned time varies by shift.
    """
    return effectiveness.oee_pooled_vs_mean(read_star(spark, data_dir))


def oee_loss_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down lost capacity into the three OEE losses, per machine type and month.

    Availability, performance and quality losses are in units, so they are additive and comparable.
    """
    return effectiveness.oee_loss_waterfall(read_star(spark, data_dir))


def machine_slicer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for each machine selection in the dashboard filter.

    Selected machines are pooled. A missing list selects all machines; unknown ids match nothing.
    """
    selections = read_table(spark, data_dir, SELECTIONS)
    return effectiveness.selection_kpis(read_star(spark, data_dir), selections)


def rolling_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's monthly OEE with its rolling three-month mean.

    The rolling mean smooths monthly noise to expose the underlying trend.
    """
    return trends.rolling_oee(read_star(spark, data_dir))


def oee_mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in the plant's OEE.

    Returns the change in percentage points and a direction label for each month with facts.
    """
    return trends.oee_mom_change(read_star(spark, data_dir))


def trailing_daily_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's daily OEE with its trailing 30-day and year-to-date OEE.

    Both windows use a ratio of sums, so a partial day has less weight than a full one.
    """
    return trends.trailing_daily_oee(read_star(spark, data_dir))


def seasonal_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the OEE drop in June and July per machine and shift.

    A positive drop shows where summer mitigations, such as cooling or holiday cover, would help.
    """
    return trends.seasonal_degradation(read_star(spark, data_dir))


def machine_vs_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each machine against the whole plant and classify it.

    Classes range from world class to critical and indicate which machines to investigate first.
    """
    return benchmarks.machine_vs_plant(read_star(spark, data_dir))


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine with the best performer of the same type.

    Machines of one type should perform alike, so the gap is the potential operational gain.
    """
    return benchmarks.peer_comparison(read_star(spark, data_dir))


def records_to_machine_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a machine scorecard directly from the raw records.

    Does not require a warehouse. Also reports how many records were excluded as unreliable.
    """
    return benchmarks.machine_scorecard(read_table(spark, data_dir, RECORDS))


def shift_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shifts by OEE within each machine name.

    The equipment is the same across shifts, so a weak shift suggests a staffing or supply issue.
    """
    return shifts.shift_rank(read_star(spark, data_dir))


def shift_gap_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's OEE per shift, with the gap between morning and night.

    A gap on nearly every machine indicates a plant-wide issue; a gap on a few is machine-specific.
    """
    return shifts.shift_gap_by_machine(read_star(spark, data_dir))


def shift_gap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the plant's OEE gap between morning and night shifts by month.

    Comparing it with the overall gap shows whether night shift underperformance is seasonal.
    """
    return shifts.shift_gap_by_month(read_star(spark, data_dir))


def factor_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the OEE spread across shifts with the spread across weekdays.

    The factor with the wider spread between its best and worst level has more room for improvement.
    """
    return shifts.factor_spread(read_star(spark, data_dir))


def unplanned_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each machine's downtime by category and flag its breakdown share.

    A high share indicates reactive rather than preventive maintenance.
    """
    return downtime.unplanned_by_machine(read_star(spark, data_dir))


def downtime_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all machines by downtime, with their cumulative share of the total.

    This Pareto analysis shows how few machines account for most of the downtime.
    """
    return downtime.downtime_concentration(read_star(spark, data_dir))


def top_downtime_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two machines by downtime, with their share of the total."""
    return downtime.top_downtime_share(read_star(spark, data_dir))


def controllable_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify downtime as controllable or uncontrollable.

    Only controllable downtime is a fair target for operations. Returns one row per reason category.
    """
    return downtime.controllable_downtime(read_star(spark, data_dir))


def breakdown_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each machine's time between breakdowns and its repair time.

    Together these distinguish frequent failures from slow repairs.
    """
    return maintenance.breakdown_reliability(read_star(spark, data_dir))


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the week before each planned maintenance with the week after.

    Fewer breakdown minutes and defects afterwards indicate that the planned downtime was justified.
    """
    return maintenance.maintenance_effect(read_star(spark, data_dir))


def breakdown_rate_since_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the breakdown rate by days since maintenance.

    The point where the rate starts to rise suggests a maintenance interval for each machine type.
    """
    return maintenance.breakdown_rate_since_maintenance(read_star(spark, data_dir))


def red_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive production days on which a machine was in the red band.

    One bad day may be noise, but three in a row require action. Ongoing streaks are flagged.
    """
    return alarms.red_band_streaks(read_star(spark, data_dir))


def oee_drop_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a machine's OEE falls far below its recent baseline.

    The baseline is each machine's previous 30 days, so drops on high performers are also detected.
    """
    return alarms.oee_drop_anomalies(read_star(spark, data_dir))


def oee_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained downward drift in each machine's OEE.

    Gradual wear causes no single-day outliers, so small shortfalls are accumulated until they
    trigger an alarm.
    """
    return alarms.oee_drift_alarms(read_star(spark, data_dir))


def production_schedule(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Generate every scheduled machine shift for a year.

    These are the records expected in a complete feed.
    """
    star = read_star(spark, data_dir)
    first_day = datetime.date(year, 1, 1)
    last_day = datetime.date(year, 12, 31)
    return schedule.production_schedule(star.machines, star.shifts, first_day, last_day)


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each machine's missing, unscheduled and duplicate shifts by month.

    The reliability of monthly OEE depends on the completeness of the shift records.
    """
    return schedule.schedule_coverage(read_star(spark, data_dir))


def schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each machine's ranges of consecutive scheduled shifts with no records.

    Each gap is one range to backfill from the source.
    """
    return schedule.schedule_gaps(read_star(spark, data_dir))


def signals_to_shift_records(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Publish per-shift run time, downtime and unit counts from the controller signals.

    These are the measured counterpart to the records that operators enter manually.
    """
    records = signals.signals_to_shift_records(read_table(spark, data_dir, SIGNALS))
    return (target or Namespace.scratch(spark)).publish("signal_shift_records", records)

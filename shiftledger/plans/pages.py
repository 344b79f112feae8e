"""Jobs that build dashboard datasets, either for a full page or for one visual on demand."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics import dashboards, visuals
from shiftledger.sources.namespace import Namespace
from shiftledger.sources.tables import read_star
from shiftledger.star import filter_machines


def dashboard_plant_overview(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Publish the plant overview page.

    Covers overall plant performance and the main problem areas.
    """
    return dashboards.plant_overview(
        read_star(spark, data_dir), target or Namespace.scratch(spark)
    )


def dashboard_machine_deep_dive(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Publish the machine deep-dive page for all machines.

    Shows why and when a machine underperforms. All its tables can be filtered by machine id.
    """
    return dashboards.machine_deep_dive(
        read_star(spark, data_dir), target or Namespace.scratch(spark)
    )


def dashboard_shift_and_time(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Publish the shift and time page.

    Shows which shifts, weekdays and months underperform.
    """
    return dashboards.shift_and_time(
        read_star(spark, data_dir), target or Namespace.scratch(spark)
    )


def dashboard_downtime(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Publish the downtime page.

    Shows downtime in total, by reason and by machine.
    """
    return dashboards.downtime_analysis(
        read_star(spark, data_dir), target or Namespace.scratch(spark)
    )


def plant_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plant's OEE, its three components and its gap to the world-class benchmark."""
    return visuals.plant_kpis(_compute_page_totals(spark, data_dir))


def machine_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all machines by OEE, with their traffic-light status."""
    return visuals.machine_ranking(_compute_page_totals(spark, data_dir, "machine_id"))


def downtime_reason_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reason's share of downtime."""
    return visuals.downtime_reason_share(
        _compute_page_totals(spark, data_dir, "reason_name")
    )


def monthly_oee_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plant's monthly OEE alongside the target."""
    return visuals.monthly_oee_trend(
        _compute_page_totals(spark, data_dir, "month_start")
    )


def machine_components(
    spark: SparkSession, data_dir: str, machines: Iterable[str] = ()
) -> DataFrame:
    """Return the three OEE components for the selected machines (all by default)."""
    totals = _compute_page_totals(spark, data_dir, "machine_id", machines=machines)
    return visuals.machine_components(totals)


def machine_shift_oee(
    spark: SparkSession, data_dir: str, machines: Iterable[str] = ()
) -> DataFrame:
    """Return OEE by shift for the selected machines (all by default)."""
    totals = _compute_page_totals(
        spark, data_dir, "machine_id", "shift_name", machines=machines
    )
    return visuals.machine_shift_oee(totals)


def machine_downtime_reasons(
    spark: SparkSession, data_dir: str, machines: Iterable[str] = ()
) -> DataFrame:
    """Return downtime by reason for the selected machines (all by default)."""
    totals = _compute_page_totals(
        spark, data_dir, "machine_id", "reason_name", machines=machines
    )
    return visuals.machine_downtime_reasons(totals)


def machine_monthly_trend(
    spark: SparkSession, data_dir: str, machines: Iterable[str] = ()
) -> DataFrame:
    """Return OEE by month for the selected machines (all by default)."""
    totals = _compute_page_totals(
        spark, data_dir, "machine_id", "month_start", machines=machines
    )
    return visuals.machine_monthly_trend(totals)


def shift_gap_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best shift, the worst shift and the gap between them."""
    return visuals.shift_gap_kpis(
        _compute_page_totals(spark, data_dir, "shift_sk", "shift_name")
    )


def oee_by_machine_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OEE per machine type."""
    return visuals.oee_by_machine_type(
        _compute_page_totals(spark, data_dir, "machine_type")
    )


def oee_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OEE per weekday."""
    return visuals.oee_by_weekday(
        _compute_page_totals(spark, data_dir, "weekday_num", "weekday_name")
    )


def defect_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the defect rate per machine type."""
    return visuals.defect_rate_by_type(
        _compute_page_totals(spark, data_dir, "machine_type")
    )


def monthly_oee_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one monthly OEE series per shift."""
    return visuals.monthly_oee_by_shift(
        _compute_page_totals(spark, data_dir, "month_start", "shift_name")
    )


def downtime_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plant's downtime hours and the unplanned share."""
    return visuals.downtime_kpis(_compute_page_totals(spark, data_dir))


def downtime_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the reasons by downtime hours."""
    return visuals.downtime_by_reason(
        _compute_page_totals(spark, data_dir, "reason_name")
    )


def monthly_downtime_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downtime hours by month and flag the peak."""
    return visuals.monthly_downtime_peak(
        _compute_page_totals(spark, data_dir, "month_start")
    )


def machine_downtime_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's downtime hours, unplanned share and severity."""
    return visuals.machine_downtime_table(
        _compute_page_totals(spark, data_dir, "machine_id")
    )


def machine_reason_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's downtime hours, pivoted by reason."""
    reasons = dashboards.get_downtime_reasons(read_star(spark, data_dir))
    return visuals.machine_reason_matrix(
        _compute_page_totals(spark, data_dir, "machine_id", "reason_name"), reasons
    )


def _compute_page_totals(
    spark: SparkSession, data_dir: str, *by: str, machines: Iterable[str] = ()
) -> DataFrame:
    return dashboards.dashboard_totals(
        filter_machines(read_star(spark, data_dir), machines), by
    )

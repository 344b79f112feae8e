"""Build the datasets for the four dashboard pages.

Each page aggregates the facts at the finest grain its visuals need and publishes each visual's
dataset as the table ``<page>_<visual>``. It returns the union of those tables in long format, with
one row per data point.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.analytics import visuals
from shiftledger.analytics.totals import measure_totals
from shiftledger.functions.columns import explode_rows
from shiftledger.functions.measures import OEE_INPUTS, is_stop
from shiftledger.operators.concurrency import run_concurrently
from shiftledger.operators.frames import few_rows, union
from shiftledger.operators.staging import materialize, scratch_scope
from shiftledger.schema import DIMENSIONS
from shiftledger.sources.namespace import Namespace
from shiftledger.star import Star

Dataset = Callable[[DataFrame], DataFrame]

_DEFAULT_SERIES = "all"


def dashboard_totals(star: Star, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate the facts shown on dashboards: those that match all four dimensions."""
    return measure_totals(star, group_cols, matching=DIMENSIONS)


def get_downtime_reasons(star: Star) -> list[str]:
    """Return the downtime reason names, ordered by surrogate key."""
    reasons = few_rows(
        star.reasons.filter(is_stop()).select("reason_sk", "reason_name")
    )
    return [name for _, name in sorted(reasons)]


def plant_overview(star: Star, namespace: Namespace) -> DataFrame:
    """Publish the KPI cards, machine ranking, downtime shares and monthly trend."""
    grain = ["machine_id", "reason_name", "month_start"]
    tables = _publish_visuals(
        namespace,
        "plant_overview",
        dashboard_totals(star, grain).select(
            *grain, *OEE_INPUTS, "actual_output", "downtime_min"
        ),
        kpi=visuals.plant_kpis,
        machine=visuals.machine_ranking,
        reason_share=visuals.downtime_reason_share,
        trend=visuals.monthly_oee_trend,
    )
    kpis = tables["kpi"].toDF("oee", "availability", "performance", "quality", "gap")
    visual_dfs = [
        _to_page_schema("kpi", kpis.unpivot([], None, "label", "value")),
        _to_page_schema(
            "machine", tables["machine"], label="machine_id", value="oee_pct"
        ),
        _to_page_schema(
            "reason_share",
            tables["reason_share"],
            label="reason_name",
            value="share_pct",
        ),
        _to_page_schema("trend", tables["trend"], label="year_month", value="oee_pct"),
    ]
    return union(visual_dfs).select(
        "visual", "label", "value", "place", "band", "target_pct"
    )


def machine_deep_dive(star: Star, namespace: Namespace) -> DataFrame:
    """Publish each machine's OEE components, OEE by shift, downtime reasons and monthly trend.

    Grouping by machine, shift, reason and month would yield nearly as many rows as the fact table,
    so the trend is aggregated in a separate pass.
    """
    grain = ["machine_id", "shift_name", "reason_name"]
    publish = functools.partial(_publish_visuals, namespace, "machine_deep_dive")
    tables, monthly_tables = run_concurrently(
        namespace.spark,
        lambda: publish(
            dashboard_totals(star, grain).select(
                *grain, *OEE_INPUTS, "actual_output", "downtime_min"
            ),
            component=visuals.machine_components,
            shift=visuals.machine_shift_oee,
            reason=visuals.machine_downtime_reasons,
        ),
        lambda: publish(
            dashboard_totals(star, ["machine_id", "month_start"]),
            trend=visuals.machine_monthly_trend,
        ),
    )
    visual_dfs = [
        _to_page_schema(
            "component", tables["component"], label="component", value="value_pct"
        ),
        _to_page_schema("shift", tables["shift"], label="shift_name", value="oee_pct"),
        _to_page_schema(
            "reason", tables["reason"], label="reason_name", value="downtime_hours"
        ),
        _to_page_schema(
            "trend", monthly_tables["trend"], label="year_month", value="oee_pct"
        ),
    ]
    return union(visual_dfs).select(
        "machine_id", "visual", "label", "value", "target_pct"
    )


def shift_and_time(star: Star, namespace: Namespace) -> DataFrame:
    """Publish the best and worst shift, OEE by type and weekday, defect rates and shift trends."""
    grain = [
        "machine_type",
        "shift_sk",
        "shift_name",
        "weekday_num",
        "weekday_name",
        "month_start",
    ]
    tables = _publish_visuals(
        namespace,
        "shift_and_time",
        dashboard_totals(star, grain).select(
            *grain, *OEE_INPUTS, "actual_output", "defective_units"
        ),
        kpi=visuals.shift_gap_kpis,
        type_oee=visuals.oee_by_machine_type,
        type_defect_rate=visuals.defect_rate_by_type,
        weekday_oee=visuals.oee_by_weekday,
        shift_trend=visuals.monthly_oee_by_shift,
    )
    kpis = explode_rows(
        {"label": F.lit(label), "series": series, "value": F.col(value_col)}
        for label, series, value_col in [
            ("best_shift", F.col("best_shift"), "best_oee_pct"),
            ("worst_shift", F.col("worst_shift"), "worst_oee_pct"),
            ("shift_gap", F.lit(_DEFAULT_SERIES), "gap_points"),
        ]
    )
    defects = tables["type_defect_rate"]
    weekdays = tables["weekday_oee"]
    trend = tables["shift_trend"]
    visual_dfs = [
        _to_page_schema("kpi", tables["kpi"].select(kpis)),
        _to_page_schema(
            "type_oee", tables["type_oee"], label="machine_type", value="oee_pct"
        ),
        _to_page_schema(
            "type_defect_rate", defects, label="machine_type", value="defect_rate_pct"
        ),
        _to_page_schema(
            "weekday_oee",
            weekdays,
            label="weekday_name",
            value="oee_pct",
            place="weekday_num",
        ),
        _to_page_schema(
            "shift_trend",
            trend,
            label="year_month",
            series="shift_name",
            value="oee_pct",
        ),
    ]
    combined = union(visual_dfs).fillna(_DEFAULT_SERIES, ["series"])
    return combined.select("visual", "label", "series", "value", "place")


def downtime_analysis(star: Star, namespace: Namespace) -> DataFrame:
    """Publish total and unplanned downtime, plus downtime by reason, month (with peak) and machine."""
    grain = ["machine_id", "reason_name", "month_start"]
    reasons = get_downtime_reasons(star)
    tables = _publish_visuals(
        namespace,
        "downtime",
        dashboard_totals(star, grain).select(*grain, "downtime_min", "breakdown_min"),
        kpi=visuals.downtime_kpis,
        machine=visuals.machine_downtime_table,
        month=visuals.monthly_downtime_peak,
        reason=visuals.downtime_by_reason,
        machine_reason=functools.partial(visuals.machine_reason_hours, reasons=reasons),
        machine_reason_matrix=functools.partial(
            visuals.machine_reason_matrix, reasons=reasons
        ),
    )
    visual_dfs = [
        _to_page_schema("kpi", tables["kpi"].withColumn("label", F.lit("plant"))),
        _to_page_schema("machine", tables["machine"], label="machine_id"),
        _to_page_schema("month", tables["month"], label="year_month"),
        _to_page_schema("reason", tables["reason"], label="reason_name"),
        _to_page_schema(
            "machine_reason",
            tables["machine_reason"],
            label="machine_id",
            series="reason_name",
        ),
    ]
    combined = union(visual_dfs).fillna(_DEFAULT_SERIES, ["series"])
    return combined.select(
        "visual",
        "label",
        "series",
        "downtime_hours",
        "unplanned_pct",
        "is_peak",
        "place",
    )


@scratch_scope()
def _publish_visuals(
    namespace: Namespace, page: str, totals: DataFrame, **datasets: Dataset
) -> dict[str, DataFrame]:
    """Publish the visuals' datasets concurrently, computing the shared totals only once."""
    shared_totals = materialize(totals) if len(datasets) > 1 else totals

    def publish(visual: str) -> DataFrame:
        return namespace.publish(f"{page}_{visual}", datasets[visual](shared_totals))

    write_tasks = (functools.partial(publish, visual) for visual in datasets)
    return dict(zip(datasets, run_concurrently(namespace.spark, *write_tasks)))


def _to_page_schema(visual: str, df: DataFrame, **column_map: str) -> DataFrame:
    """Conform a dataset to its page's schema. ``column_map`` maps target to source column names."""
    renamed = df.withColumnsRenamed(
        {source: target for target, source in column_map.items()}
    )
    return renamed.withColumn("visual", F.lit(visual))

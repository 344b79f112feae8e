"""End-to-end tests from CSV to analytics on twelve synthetic shifts with hand-computed results."""

import datetime

import pytest
from pyspark.sql import functions as F

from shiftledger.analytics import (
    benchmarks,
    downtime,
    effectiveness,
    shifts,
    trends,
    visuals,
)
from shiftledger.analytics.dashboards import dashboard_totals
from shiftledger.analytics.schedule import production_schedule
from shiftledger.functions import measures
from shiftledger.quality import gates, profiling, validation
from shiftledger.schema import CORE_FIELDS, FACT, MACHINE
from shiftledger.sources.exports import scan_csv
from shiftledger.warehouse.build import build_star
from tests.support import values

VALID_CSV = """\
Date,Machine_ID,Machine_Name,Machine_Type,Theoretical_Max_Output,Shift,Planned_Time_Min,\
Run_Time_Min,Downtime_Min,Downtime_Reason,Actual_Output_Units,Good_Units,Defective_Units
2024-01-01,M002,Drill Y,Drill Press,240,Morning,480,432,48,Tool Change,200,192,8
2024-01-01,M001,Lathe X,CNC Lathe,480,Morning,480,480,0,No Downtime,450,432,18
2024-01-01,M001,Lathe X,CNC Lathe,480,Afternoon,480,480,0,No Downtime,450,432,18
2024-01-01,M001,Lathe X,CNC Lathe,480,Night,480,420,60,Planned Maintenance,400,384,16
2024-02-29,M003,Line P,Assembly,400,Morning,480,420,60,Material Shortage,320,300,20
2024-02-29,M004,Line Q,Assembly,400,Night,480,240,240,Unplanned Breakdown,180,160,20
2024-03-02,M003,Line P,Assembly,400,Morning,480,420,60,Unplanned Breakdown,320,300,20
2024-03-02,M004,Line Q,Assembly,400,Afternoon,480,240,240,Power Failure,180,160,20
2024-12-30,M002,Drill Y,Drill Press,240,Night,480,360,120,Operator Absence,150,120,30
2024-12-30,M004,Line Q,Assembly,400,Morning,480,0,480,Unplanned Breakdown,0,0,0
2025-01-02,M003,Line P,Assembly,400,Afternoon,480,420,60,Quality Check Hold,320,300,20
2025-01-02,M002,Drill Y,Drill Press,240,Afternoon,480,456,24,Unplanned Breakdown,160,144,16
"""

# Injected data quality issues, in order: a duplicate, a renamed machine, an unknown shift, a
# missing reason, out-of-range values, an unpadded date, and inconsistent totals.
INVALID_CSV_ROWS = """\
2024-01-01,M001,Lathe X,CNC Lathe,480,Morning,480,480,0,No Downtime,450,432,18
2025-01-03,M001,Lathe Renamed,CNC Lathe,500,Morning,480,480,0,No Downtime,450,432,18
2025-01-03,M002,Drill Y,Drill Press,240,Weekend,480,432,48,Tool Change,200,192,8
2025-01-03,M003,Line P,Assembly,400,Morning,480,480,0,None,320,300,20
2025-01-03,M004,Line Q,Assembly,400,Morning,510,500,10,Tool Change,180,160,20
2025-1-4,M001,Lathe X,CNC Lathe,480,Morning,480,480,0,No Downtime,450,432,18
2025-01-06,M002,Drill Y,Drill Press,240,Morning,480,480,30,No Downtime,200,192,9
"""


def scan_csv_text(spark, data_dir, csv_text):
    (data_dir / "shifts.csv").write_text(csv_text)
    return scan_csv(spark, str(data_dir)).withColumn("record_id", F.col("row_no"))


@pytest.fixture(scope="module")
def star(spark, labels, tmp_path_factory):
    return build_star(
        scan_csv_text(spark, tmp_path_factory.mktemp("sound"), VALID_CSV), *labels
    )


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    return scan_csv_text(
        spark, tmp_path_factory.mktemp("faulty"), VALID_CSV + INVALID_CSV_ROWS
    )


def test_machines_are_keyed_by_id_and_facts_by_input_order(star):
    assert values(star.machines, "machine_sk", "machine_id")[:2] == [
        (1, "M001"),
        (2, "M002"),
    ]
    assert values(star.facts, "fact_sk", "machine_sk") == list(
        enumerate([2, 1, 1, 1, 3, 4, 3, 4, 2, 4, 3, 2], start=1)
    )


def test_date_dimension_uses_iso_week_with_calendar_year(star):
    columns = ("date_key", "quarter_num", "year_num", "week_num", "weekday_name")
    assert values(star.dates, *columns) == [
        (20240101, 1, 2024, 1, "Monday"),
        (20240229, 1, 2024, 9, "Thursday"),
        (20240302, 1, 2024, 9, "Saturday"),
        (20241230, 4, 2024, 1, "Monday"),
        (20250102, 1, 2025, 1, "Thursday"),
    ]


def test_measures_per_machine(star):
    columns = (
        "machine_id",
        *measures.oee_components(),
        "oee_pct",
        "unplanned_pct",
        "band",
    )
    assert values(effectiveness.machine_measures(star), *columns) == [
        ("M001", 95.8333, 94.2029, 96.0, 86.6667, 0.0, "Green"),
        ("M002", 86.6667, 81.7308, 89.4118, 63.3333, 12.5, "Yellow"),
        ("M003", 87.5, 91.4286, 93.75, 75.0, 33.3333, "Yellow"),
        ("M004", 33.3333, 90.0, 88.8889, 26.6667, 75.0, "Red"),
    ]


def test_plant_kpis(star):
    assert values(visuals.plant_kpis(dashboard_totals(star))) == [
        (64.1971, 75.8333, 90.6196, 93.4185, 20.8029)
    ]


def test_shift_without_output_has_zero_oee_and_null_quality(star):
    machine_totals = visuals.machine_slice(
        dashboard_totals(star, ["machine_id", "shift_name"]), ["M004"]
    )
    morning_totals = machine_totals.filter("shift_name = 'Morning'")
    assert values(
        morning_totals, *measures.oee_components().values(), measures.oee_pct()
    ) == [(0.0, None, None, 0.0)]


def test_machine_slice_accepts_list_dataframe_or_empty_selection(star):
    assembly_machines = star.machines.filter("machine_type = 'Assembly'")
    assert (
        visuals.machine_slice(
            star.machines, assembly_machines.union(assembly_machines)
        ).count()
        == 2
    )
    assert visuals.machine_slice(star.machines, []).count() == 4
    assert visuals.machine_slice(star.machines, ["m001"]).count() == 0


def test_assigns_each_performance_class_and_severity(star):
    assert values(
        benchmarks.machine_vs_plant(star), "machine_id", "performance_class"
    ) == [
        ("M001", "World Class"),
        ("M002", "Below Plant Average"),
        ("M003", "Above Plant Average"),
        ("M004", "Critical Underperformer"),
    ]
    severities = values(downtime.unplanned_by_machine(star), "machine_id", "severity")
    assert [severity for _, severity in severities] == [
        "MODERATE",
        "MODERATE",
        "HIGH",
        "CRITICAL",
    ]


def test_rejects_out_of_order_severity_thresholds(star):
    with pytest.raises(ValueError, match="cut-off"):
        downtime.unplanned_by_machine(star, critical=20, high=30)


def test_rolling_mean_skips_months_without_facts(star):
    drill_oee = trends.rolling_oee(star).filter("machine_id = 'M002'")
    assert values(drill_oee, "year_num", "month_num", "oee_pct", "rolling_oee_pct") == [
        (2024, 1, 80.0, 80.0),
        (2024, 12, 50.0, 65.0),
        (2025, 1, 60.0, 63.3333),
    ]


def test_tied_shifts_share_a_rank(star):
    lathe_ranks = shifts.shift_rank(star).filter("machine_name = 'Lathe X'")
    assert values(lathe_ranks, "shift_name", "shift_rank") == [
        ("Afternoon", 1),
        ("Morning", 1),
        ("Night", 3),
    ]


def test_month_over_month_trend(star):
    assert values(
        trends.oee_mom_change(star), "year_num", "month_num", "oee_pct", "trend"
    ) == [
        (2024, 1, 85.1504, None),
        (2024, 2, 57.5, "▼ Declining"),
        (2024, 3, 57.5, "Flat"),
        (2024, 12, 25.0, "▼ Declining"),
        (2025, 1, 70.0952, "▲ Improving"),
    ]


def test_best_and_worst_shift(star):
    kpis = visuals.shift_gap_kpis(dashboard_totals(star, ["shift_sk", "shift_name"]))
    assert values(kpis) == [("Afternoon", 68.4559, "Night", 58.7917, 9.6642)]


def test_2024_schedule_has_890_shifts_per_machine_on_314_days(star):
    date_range = datetime.date(2024, 1, 1), datetime.date(2024, 12, 31)
    schedule = production_schedule(star.machines, star.shifts, *date_range)
    assert values(schedule, "count(*)", "count(DISTINCT full_date)") == [(4 * 890, 314)]


def test_profiling_detects_data_quality_issues(faulty):
    report = profiling.profile_report(faulty.select(*CORE_FIELDS))
    results = {(row.check_name, row.column_name): row for row in report.collect()}
    assert {check: row.n for check, row in results.items() if row.passed is False} == {
        ("duplicates", "*"): 1,
        ("nulls", "downtime_reason"): 1,
        ("nulls", "*"): 1,
        ("out_of_range", "planned_time_min"): 1,
        ("out_of_range", "run_time_min"): 1,
    }
    assert results["no_downtime", "downtime_reason"].n == 6
    assert results["max_date", "prod_date"].date_value == datetime.date(2025, 1, 6)
    identity_checks = gates.check_measure_identities(faulty)
    assert values(identity_checks, "violations", "first_record_id") == [(1, 19)] * 3


def test_quality_gate_reports_each_unresolved_foreign_key(faulty, labels):
    with pytest.raises(gates.CheckFailed) as exc_info:
        build_star(faulty, *labels)
    first_unresolved_ids = {
        row.foreign_key: row.first_record_id for row in exc_info.value.failures
    }
    assert first_unresolved_ids == {"shift_sk": 15, "reason_sk": 16, "date_key": 18}


def test_build_star_deduplicates_when_enabled_and_keeps_first_machine_name(
    faulty, labels
):
    star = build_star(faulty, *labels, gate=False, drop_duplicates=True)
    assert values(star.facts, "count(*)", "max(fact_sk)") == [(18, 18)]
    assert values(star.machines)[0] == (1, "M001", "Lathe X", "CNC Lathe", 480)


def test_validation_report_detects_each_violation(star):
    machines = star.machines.filter("machine_id <> 'M004'").replace(
        "M003", "ELEVEN-LONG"
    )
    facts = star.facts.replace(2, 1, subset=["fact_sk"])
    invalid_star = star.replacing(MACHINE, machines).replacing(FACT, facts)
    report = validation.validation_report(
        invalid_star, {MACHINE.name: 4, FACT.name: 12}
    )
    assert values(
        report.filter("NOT passed"), "check_name", "table_name", "actual"
    ) == [
        ("column_declarations", "dim_machine", 1),
        ("orphans", "dim_machine", 3),
        ("primary_key", "fact_oee_daily", 1),
        ("row_count", "dim_machine", 3),
        ("verdict", "*", 4),
    ]

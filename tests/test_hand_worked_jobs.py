"""End-to-end job tests on small synthetic datasets with hand-calculated expected results.

Every machine is rated at 100 units, so the OEE of a full shift equals its good unit count.
"""

import datetime

import pytest

from shiftledger.plans import checks, pages, reports
from shiftledger.rules import BREAKDOWN, MAINTENANCE, NO_DOWNTIME, REASONS, SHIFTS
from shiftledger.schema import (
    DATE,
    FACT,
    MACHINE,
    REASON,
    RECORDS,
    SELECTIONS,
    SHIFT,
    SIGNALS,
)
from tests.support import records, values, write_tables

MACHINE_TYPES = {"M1": "Lathe", "M2": "Lathe", "M3": "Press"}
MORNING, AFTERNOON, NIGHT = 1, 2, 3


def day(offset):
    """Return the date `offset` days after Monday, 1 January 2024."""
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=offset)


def make_fact(
    offset, good=80, shift=MORNING, machine=1, reason=NO_DOWNTIME, down=0, defective=0
):
    return {
        "date_key": int(f"{day(offset):%Y%m%d}"),
        "machine_sk": machine,
        "shift_sk": shift,
        "reason_sk": next(key for key, name, *_ in REASONS if name == reason),
        "planned_time_min": 480,
        "run_time_min": 480 - down,
        "downtime_min": down,
        "actual_output": good + defective,
        "good_units": good,
        "defective_units": defective,
    }


def write_plant_tables(data_dir, facts, shifts=SHIFTS):
    def make_date_row(date_key):
        date = datetime.datetime.strptime(str(date_key), "%Y%m%d").date()
        month_fields = date.month, f"{date:%B}", (date.month + 2) // 3
        return (
            date_key,
            date,
            date.day,
            *month_fields,
            date.year,
            *date.isocalendar()[1:],
            f"{date:%A}",
        )

    dimensions = {
        MACHINE: [
            (int(name[1]), name, name, machine_type, 100)
            for name, machine_type in MACHINE_TYPES.items()
        ],
        SHIFT: shifts,
        REASON: REASONS,
        DATE: map(make_date_row, {row["date_key"] for row in facts}),
    }
    tables = {
        t: [dict(zip(t.columns, row)) for row in rows] for t, rows in dimensions.items()
    }
    fact_rows = [{"fact_sk": key, **row} for key, row in enumerate(facts, start=1)]
    return write_tables(data_dir, {**tables, FACT: fact_rows})


@pytest.fixture(scope="module")
def four_shifts(tmp_path_factory):
    """Write a dataset with two shifts on a Monday in January and two on a Thursday in February."""
    facts = [
        make_fact(0, 90, MORNING, 1, "Tool Change", down=60, defective=10),
        make_fact(0, 70, NIGHT, 1, BREAKDOWN, down=60, defective=30),
        make_fact(31, 30, NIGHT, 2, BREAKDOWN, down=360),
        make_fact(31, 70, MORNING, 3),
    ]
    data_dir = tmp_path_factory.mktemp("four_shifts")
    machine_filters = [None, ["M1", "M1", None, "m2"], ["M9"]]
    selections = [
        {"selection_id": n, "machine_ids": ids} for n, ids in enumerate(machine_filters)
    ]
    write_tables(data_dir, {SELECTIONS: selections})
    return write_plant_tables(data_dir, facts)


EXPECTED_RESULTS = {
    reports.peer_comparison: [
        ("M1", "Lathe", 80, 80, 2, 1, 50, 0),
        ("M2", "Lathe", 30, 80, 6, 3, 100, 50),
        ("M3", "Press", 70, 70, 0, None, None, None),
    ],
    reports.shift_gap_by_machine: [
        ("M1", 90, None, 70, 20),
        ("M2", None, None, 30, None),
        ("M3", 70, None, None, None),
    ],
    reports.factor_spread: [
        ("shift", 2, "Morning", 80, "Night", 50, 30),
        ("weekday", 2, "Monday", 80, "Thursday", 50, 30),
    ],
    reports.controllable_downtime: [
        (False, "Planned", 1, 1, 12.5, 12.5),
        (True, "Unplanned", 2, 7, 87.5, 87.5),
    ],
    reports.downtime_concentration: [
        ("M1", 2, 2, 25, 100, True),
        ("M2", 1, 6, 75, 75, True),
        ("M3", 3, 0, 0, 100, False),
    ],
    reports.machine_slicer_kpis: [
        (0, 3, 4, 75, 100, 86.6667, 8, 65),
        (1, 1, 2, 87.5, 114.2857, 80, 2, 80),
        (2, 0, 0, None, None, None, None, None),
    ],
    pages.plant_kpis: [(65, 75, 100, 86.6667, 20)],
    pages.machine_ranking: [
        ("M1", 80, 1, "Green"),
        ("M2", 30, 3, "Red"),
        ("M3", 70, 2, "Yellow"),
    ],
    pages.downtime_reason_share: [("Tool Change", 12.5), (BREAKDOWN, 87.5)],
    pages.monthly_oee_trend: [("2024-01", 80, 85), ("2024-02", 50, 85)],
    pages.machine_monthly_trend: [
        ("M1", "2024-01", 80, 85),
        ("M2", "2024-02", 30, 85),
        ("M3", "2024-02", 70, 85),
    ],
    pages.shift_gap_kpis: [("Morning", 80, "Night", 50, 30)],
    pages.oee_by_weekday: [(1, "Monday", 80), (4, "Thursday", 50)],
    pages.monthly_oee_by_shift: [
        ("2024-01", "Morning", 90),
        ("2024-01", "Night", 70),
        ("2024-02", "Morning", 70),
        ("2024-02", "Night", 30),
    ],
    pages.downtime_by_reason: [("Tool Change", 1, 2), (BREAKDOWN, 7, 1)],
    pages.monthly_downtime_peak: [("2024-01", 2, False), ("2024-02", 6, True)],
    pages.machine_downtime_table: [
        ("M1", 2, 50, "CRITICAL"),
        ("M2", 6, 100, "CRITICAL"),
        ("M3", 0, None, None),
    ],
    pages.oee_by_machine_type: [("Lathe", 63.3333), ("Press", 70)],
    pages.defect_rate_by_type: [("Lathe", 17.3913), ("Press", 0)],
    pages.downtime_kpis: [(8, 87.5)],
    pages.machine_downtime_reasons: [
        ("M1", "Tool Change", 1),
        ("M1", BREAKDOWN, 1),
        ("M2", BREAKDOWN, 6),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_reports_match_expected_results(spark, four_shifts, job):
    assert values(job(spark, four_shifts)) == EXPECTED_RESULTS[job]


def test_machine_filter_returns_only_selected_machines(spark, four_shifts):
    filtered_df = pages.machine_shift_oee(spark, four_shifts, ["M1", "M9"])
    assert values(filtered_df) == [("M1", "Morning", 90), ("M1", "Night", 70)]
    assert values(pages.machine_components(spark, four_shifts, ["M9"])) == []


def test_performance_can_exceed_100_percent(spark, four_shifts):
    assert values(pages.machine_components(spark, four_shifts, ["M2"])) == [
        ("M2", "availability", 25),
        ("M2", "performance", 120),
        ("M2", "quality", 100),
    ]


def test_reason_matrix_fills_missing_values_with_zero(spark, four_shifts):
    hour_cols = [
        f"{name}_hours"
        for name in ("unplanned_breakdown", "tool_change", "power_failure")
    ]
    assert values(
        pages.machine_reason_matrix(spark, four_shifts), "machine_id", *hour_cols
    ) == [
        ("M1", 1, 1, 0),
        ("M2", 6, 0, 0),
        ("M3", 0, 0, 0),
    ]


def test_cube_computes_ratios_from_sums_at_each_level(spark, four_shifts):
    rows = values(reports.measure_cube(spark, four_shifts))
    cube = {row[:3]: (row[3:10], row[10:]) for row in rows}
    assert len(rows) == len(cube) == 21
    assert cube["(all)", "(all)", "(all)"] == (
        (4, 1920, 1440, 480, 300, 260, 40),
        (75, 100, 86.6667, 13.3333, 87.5, 65, 20),
    )
    assert cube["Lathe", "Night", "(all)"] == (
        (2, 960, 540, 420, 130, 100, 30),
        (56.25, 115.5556, 76.9231, 23.0769, 100, 50, 35),
    )


def test_output_without_planned_time_is_pooled_but_not_averaged(spark, tmp_path):
    half_shift = {
        **make_fact(1, 40, down=120),
        "planned_time_min": 240,
        "run_time_min": 120,
    }
    unplanned_shift = {**make_fact(2, 30), "planned_time_min": 0, "run_time_min": 0}
    data_dir = write_plant_tables(
        tmp_path, [make_fact(0, 80), half_shift, unplanned_shift]
    )
    assert values(reports.oee_pooled_vs_mean(spark, data_dir)) == [
        ("M1", 3, 2, 83.3333, 60)
    ]


def test_schedule_gap_spans_weekend(spark, tmp_path):
    sunday_overtime = make_fact(6)
    facts = [
        make_fact(5, shift=MORNING),
        sunday_overtime,
        make_fact(7, shift=AFTERNOON),
    ]
    assert values(
        reports.schedule_gaps(spark, write_plant_tables(tmp_path, facts))
    ) == [("M1", day(5), "Afternoon", day(7), "Morning", 2)]


def test_detects_all_gaps_in_long_schedule(spark, tmp_path):
    # Eleven weeks have 187 slots. Filling every third slot leaves 62 gaps of two slots each.
    slots = [
        (n, s) for n in range(77) for s in range(1, [3, 3, 3, 3, 3, 2, 0][n % 7] + 1)
    ]
    facts = [
        make_fact(offset, shift=shift, machine=1 + slot_index % 3)
        for slot_index, (offset, shift) in enumerate(slots)
        if slot_index % 3 < 2 or slot_index in (2, 185)
    ]
    gaps_df = reports.schedule_gaps(spark, write_plant_tables(tmp_path, facts))
    assert values(gaps_df.groupBy("machine_id", "missing_slots").count()) == [
        ("M1", 2, 62),
        ("M2", 2, 61),
        ("M3", 182, 1),
    ]


def test_coverage_distinguishes_missing_unscheduled_and_duplicate_shifts(
    spark, tmp_path
):
    # The facts span Wednesday, 31 January to Sunday, 4 February.
    data_dir = write_plant_tables(
        tmp_path, [make_fact(30), make_fact(30), make_fact(34)]
    )
    assert values(reports.schedule_coverage(spark, data_dir)) == [
        ("M1", 2024, 1, 3, 2, 0, 1, 33.3333),
        ("M1", 2024, 2, 8, 8, 1, 0, 0),
    ]


def test_expected_row_counts_are_unaffected_by_incomplete_shift_dimension(
    spark, tmp_path
):
    data_dir = write_plant_tables(
        tmp_path, [make_fact(0), make_fact(6)], shifts=SHIFTS[:2]
    )
    counts_df = checks.post_load_validation(spark, data_dir).filter(
        "check_name = 'row_count'"
    )
    expected = dict(values(counts_df, "table_name", "expected"))
    assert (expected[FACT.name], expected[SHIFT.name]) == (3 * 17, 3)


def test_run_state_carries_across_shift_boundary_for_at_most_30_minutes(
    spark, tmp_path
):
    signals = [
        {
            "signal_id": hour,
            "machine_id": "M1",
            "event_time": datetime.datetime(2024, 1, 2, hour, minute),
            "run_state": state,
            "good_units": good,
        }
        for hour, minute, state, good in [
            (5, 50, "RUNNING", 4),
            (7, 0, "STOPPED", None),
        ]
        * 2
    ]
    data_dir = write_tables(tmp_path, {SIGNALS: signals})
    assert values(reports.signals_to_shift_records(spark, data_dir)) == [
        ("M1", day(0), "Night", 600, 0, 1, 4, 0),
        ("M1", day(1), "Morning", 1200, 0, 1, 0, 0),
    ]


def test_drift_alarm_fires_only_above_threshold_and_resets_score(spark, tmp_path):
    # With baseline 80 and slack 5, the CUSUM score is 40, 80, 81, then 0, 50, 100 after the reset.
    daily_oee = [80] * 30 + [35, 35, 74, 100, 25, 25]
    data_dir = write_plant_tables(
        tmp_path, [make_fact(offset, good) for offset, good in enumerate(daily_oee)]
    )
    assert values(reports.oee_drift_alarms(spark, data_dir)) == [
        ("M1", day(32), 1, 80, 81),
        ("M1", day(35), 2, 80, 100),
    ]


def test_drop_of_exactly_three_standard_deviations_is_anomaly(spark, tmp_path):
    baseline_oee = [78] * 5 + [82] * 5 + [80]
    facts = [
        make_fact(offset, good, machine=machine)
        for machine, latest_oee in [(1, 74), (2, 75)]
        for offset, good in enumerate([*baseline_oee, latest_oee])
    ]
    assert values(
        reports.oee_drop_anomalies(spark, write_plant_tables(tmp_path, facts))
    ) == [("M1", day(11), 74, 11, 80, 2, -3)]


def test_red_streak_ends_at_60_percent_oee_and_spans_missing_days(spark, tmp_path):
    daily_oee = {0: 50, 1: 50, 2: 60, 3: 30, 9: 40, 10: 59}
    data_dir = write_plant_tables(
        tmp_path, [make_fact(*entry) for entry in daily_oee.items()]
    )
    assert values(reports.red_streaks(spark, data_dir)) == [
        ("M1", day(3), day(10), 3, 43, True)
    ]


def test_trailing_window_spans_30_days_and_ytd_resets_each_year(spark, tmp_path):
    data_dir = write_plant_tables(
        tmp_path,
        [make_fact(-1, 10), make_fact(28, 40), make_fact(28, 70), make_fact(29, 100)],
    )
    assert values(reports.trailing_daily_oee(spark, data_dir)) == [
        ("M1", day(-1), 10, 10, 1, 10),
        ("M1", day(28), 55, 40, 2, 55),
        ("M1", day(29), 100, 70, 2, 70),
    ]


def test_maintenance_effect_compares_seven_days_before_and_after(spark, tmp_path):
    breakdowns = [
        make_fact(offset, 75, reason=BREAKDOWN, down=30, defective=25)
        for offset in (0, 1, 8)
    ]
    facts = [
        *breakdowns,
        make_fact(8, reason=MAINTENANCE),
        make_fact(15, 98, defective=2),
        make_fact(16),
    ]
    assert values(
        reports.maintenance_effect(spark, write_plant_tables(tmp_path, facts))
    ) == [("M1", day(8), 1, 1, 30, 0, 25, 2)]


def test_short_shift_has_less_weight_in_pooled_oee_than_in_mean(spark, tmp_path):
    # Pooled: run/planned time is 540/600 and good/ideal output is 120/150. Per-shift OEE: 80, 40.
    short_shift = {**make_fact(1, 40), "planned_time_min": 120, "run_time_min": 60}
    data_dir = write_plant_tables(tmp_path, [make_fact(0, 80), short_shift])
    assert values(reports.oee_pooled_vs_mean(spark, data_dir)) == [("M1", 2, 2, 72, 60)]


def test_reconciliation_compares_latest_record_with_all_matching_facts(spark, tmp_path):
    matching_fact = make_fact(0, 300, reason="Tool Change", down=60, defective=20)
    facts = [
        matching_fact,
        {**matching_fact, "machine_sk": 2},
        make_fact(0, 10, machine=2),
    ]
    not_loaded = {"prod_date": "2030-01-01"}
    source_records = records(
        {"good_units": 1}, {}, {"machine_id": "M2"}, {"machine_id": "M9"}, not_loaded
    )
    write_tables(tmp_path, {RECORDS: source_records})
    result_df = checks.source_warehouse_reconciliation(
        spark, write_plant_tables(tmp_path, facts)
    )
    assert values(result_df.drop("full_date", "shift_name")) == [
        ("M1", 2, 1, 1, "equal", 0),
        ("M2", 3, 2, 1, "different", -10),
        ("M9", 4, 0, 0, "missing", 300),
    ]

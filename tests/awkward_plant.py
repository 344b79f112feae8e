"""A small plant dataset of edge cases. All data, including the corrupted text, is synthetic.

Covers ties, zero divisors, sums that cancel out, 32-bit limits, orphaned facts, duplicates, a
skewed machine key, non-BMP characters, and signals in the daylight saving time gap.
"""

from __future__ import annotations

import datetime
import random

from shiftledger.functions.csv_fields import HEADERS
from shiftledger.rules import REASONS, SHIFTS
from shiftledger.schema import (
    CORE_FIELDS,
    DATE,
    EXPORTS,
    FACT,
    MACHINE,
    MEASURES,
    REASON,
    RECORDS,
    SELECTIONS,
    SHIFT,
    SIGNALS,
    Table,
)

INT32_MAX = 2**31 - 1
START_DATE = datetime.date(2023, 12, 15)
NUM_DAYS = 200
# In the test session's time zone, DST starts the following night (02:00 jumps to 03:00).
SIGNAL_START_TIME = datetime.datetime(2024, 3, 30, 20, 0)

# Surrogate key, ID, name, type and maximum output per shift.
_MACHINES = [
    (1, "MC0", "Unassigned", "Assembly", 400),
    (2, "MC10", 'Lathe 12", rear', "CNC Lathe", 400),
    (3, "MC2", "Twin", "CNC Lathe", 320),
    (5, "mc2", "Twin", "Welding", 480),
    (6, "M\N{FULLWIDTH DIGIT ONE}", "O'Neil \\ ${cell}", "Welding", 400),
    (7, "M\N{WRENCH}", "\N{WRENCH}" * 50, "Assembly", 400),
    (8, "UNRATED", "Unrated", "Drill Press", 0),
    (9, "FAR-TOO-LONG-ID", "Long id", "Drill Press", -100),
    (11, "EQUAL-A", "Equal A", "Milling Machine", 400),
    (12, "EQUAL-B", "Equal B", "Milling Machine", 400),
    (13, "CANCELS", "Cancels", "Press", 400),
    (14, "IDLE", "Never ran", "Press", 400),
]
_ORPHAN_MACHINE_SK = 15

_BAD_DATES = [
    "2024-1-5",
    "2024-02-30",
    "2023-02-29",
    " 2024-01-05",
    "2024-01-05 ",
    "2024-1-05 ",
    "2024-01-5T",
    "2024-01-05\n",
    "2024-01-05 00:00:00",
    "05/01/2024",
    "+024-01-05",
    "0000-01-01",
    "\N{FULLWIDTH DIGIT TWO}024-01-05",
    "",
]
_BAD_SHIFTS = ["morning", "Night ", "Nigth", "Spät", "", "Weekend"]
_BAD_REASONS = ["NO_DOWNTIME", "Too Change", "tool change", "?", "换刀", "Coolant Leak"]
_EDGE_CASE_NUMBERS = [
    "12 pcs",
    "1.5",
    "7.00",
    "+7",
    " 7",
    "1e2",
    "-0",
    "007.0",
    "2147483648",
    "-",
]


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate rows for every input table."""
    rng = random.Random(seed)
    days = [START_DATE + datetime.timedelta(offset) for offset in range(NUM_DAYS)]
    dimension_days = [
        day for day in days if rng.random() < (0.3 if day.weekday() == 6 else 0.97)
    ]
    tables = {
        MACHINE: _rows_to_dicts(MACHINE, _MACHINES),
        SHIFT: _rows_to_dicts(SHIFT, SHIFTS),
        REASON: _rows_to_dicts(REASON, REASONS),
        DATE: _rows_to_dicts(DATE, map(_build_date_row, dimension_days)),
        FACT: _generate_facts(rng, days),
        RECORDS: _generate_records(rng, days),
        EXPORTS: _generate_exports(rng, days),
        SIGNALS: _generate_signals(rng),
        SELECTIONS: _generate_selections(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _rows_to_dicts(table: Table, rows) -> list[dict]:
    return [dict(zip(table.columns, row)) for row in rows]


def _date_key(day: datetime.date) -> int:
    return int(f"{day:%Y%m%d}")


def _build_date_row(day: datetime.date) -> tuple:
    month_fields = (day.month, f"{day:%B}", (day.month + 2) // 3, day.year)
    week_fields = (day.isocalendar().week, day.isoweekday(), f"{day:%A}")
    return (_date_key(day), day, day.day, *month_fields, *week_fields)


def _generate_measures(rng: random.Random, units_per_min: float = 0.7) -> list[int]:
    downtime = rng.choice([0, 0, 30, 60, 60, 120, 240])
    actual_units = int((480 - downtime) * units_per_min * rng.uniform(0.95, 1.05))
    measures = [480, 480 - downtime, downtime, actual_units, actual_units - 10, 10]
    if rng.random() < 0.1:
        measures[rng.randrange(6)] = rng.choice([0, 0, -60, 400, 500, 501])
    return measures


def _generate_facts(rng: random.Random, days: list[datetime.date]) -> list[dict]:
    rows = []
    for day_index, day in enumerate(days):
        for machine_sk in (1, 1, 1, 2, 3, 5, 6, 7, 8, 9, _ORPHAN_MACHINE_SK):
            for shift_sk in (1, 2, 3):
                is_idle = (
                    machine_sk == 3
                    and day.month in (2, 3)
                    or machine_sk == 5
                    and shift_sk == 3
                )
                if is_idle or rng.random() < (
                    0.8 if machine_sk > 6 or day.weekday() == 6 else 0.1
                ):
                    continue
                units_per_min = 0.9 - day_index / 400 if machine_sk == 2 else 0.7
                keys = [
                    _date_key(day),
                    machine_sk,
                    rng.choice([shift_sk] * 50 + [4]),
                    rng.randrange(9),
                ]
                rows.append([*keys, *_generate_measures(rng, units_per_min)])
    for day in days[3:6]:
        for shift_sk in (1, 2):
            rows += [
                [
                    _date_key(day),
                    tied_machine_sk,
                    shift_sk,
                    0,
                    480,
                    480,
                    0,
                    310,
                    300,
                    10,
                ]
                for tied_machine_sk in (11, 12)
            ]
        rows.append([_date_key(day), 13, 1, 1, 480, 120, 60, 50, 40, 10])
        rows.append([_date_key(day), 13, 2, 2, 480, -120, -60, -50, 40, 10])
        rows.append([_date_key(day), 13, 3, 3, 0, 0, 0, 0, 5, 0])
        rows.append([_date_key(day), 7, 1, 1, *[INT32_MAX] * 4, 300, INT32_MAX])
    facts = _rows_to_dicts(
        FACT, ([fact_sk, *row] for fact_sk, row in enumerate(rows, start=1))
    )
    return facts + [dict(fact) for fact in rng.sample(facts[:-50], 40)]


def _generate_core_fields(rng: random.Random, day: datetime.date) -> dict:
    new_machines = [(0, f"N{i}", f"Link {i // 2}", "Welding", 300) for i in range(8)]
    _, *machine_fields = rng.choice([_MACHINES[0]] * 5 + _MACHINES[:7] + new_machines)
    planned_time, run_time, downtime, *units = _generate_measures(rng)
    reason = rng.choice([REASONS[1], *REASONS])[1]
    row = [
        day.isoformat(),
        *machine_fields,
        rng.choice(SHIFTS)[1],
        planned_time,
        run_time,
        downtime,
        reason,
        *units,
    ]
    return dict(zip(CORE_FIELDS, row))


def _corrupt_fields(rng: random.Random, fields: dict) -> None:
    corrupt_values = {
        "prod_date": rng.choice([*_BAD_DATES, "2024-12-30", "1969-12-31"]),
        "shift_name": rng.choice(_BAD_SHIFTS),
        "downtime_reason": rng.choice(_BAD_REASONS),
        "machine_id": rng.choice(["MC2 ", "", "ELEVEN-LONG", "TEN-LONG-1 "]),
        "theoretical_max_output": rng.choice([0, 410]),
        rng.choice(list(MEASURES.values())): rng.choice([INT32_MAX, -INT32_MAX - 1]),
        rng.choice(list(CORE_FIELDS)): None,
    }
    fields.update(
        rng.sample(sorted(corrupt_values.items(), key=str), rng.choice([1, 1, 2, 3]))
    )


def _generate_records(rng: random.Random, days: list[datetime.date]) -> list[dict]:
    signal_day = SIGNAL_START_TIME.date()
    production_days = [
        signal_day + datetime.timedelta(offset) for offset in range(-3, 5)
    ]
    production_days += [days[1], days[-1] + datetime.timedelta(40)]
    rows = []
    for i in range(900):
        day = rng.choice(production_days)
        fields = _generate_core_fields(rng, day)
        if fields["machine_id"].startswith("N") and rng.random() < 0.3:
            fields["machine_name"] = f"Link {(int(fields['machine_id'][1:]) + 1) // 2}"
        stated_values = [
            round(fields["run_time_min"] / 4.8, 1),
            87.6,
            87.7,
            0.875,
            float("nan"),
            None,
        ]
        if rng.random() < 0.3:
            _corrupt_fields(rng, fields)
        midnight = datetime.datetime.combine(day, datetime.time())
        rows.append(
            {
                "record_id": 5_000_000_000 + 7 * i,
                "received_at": midnight
                + datetime.timedelta(minutes=rng.randrange(4000)),
                **fields,
                "month_text": rng.choice([f"{day:%B}", f"{day:%b}", None]),
                "weekday_text": rng.choice([f"{day:%A}", "FRIDAY", None]),
                **{
                    name: rng.choice(stated_values)
                    for name in RECORDS.columns
                    if "stated" in name
                },
                "crew_code": rng.choice(["amber", "nan", None]),
                "remarks": rng.choice(["belt snapped", "", None]),
            }
        )
    return rows


def _format_csv_field(rng: random.Random, value: object) -> str:
    text = rng.choice(["", "NA", "None", "#N/A N/A"]) if value is None else str(value)
    text = text.replace("\n", "")
    if isinstance(value, int) and rng.random() < 0.1:
        text += ".0"
    if "," in text or '"' in text or rng.random() < 0.05:
        return '"' + text.replace('"', '""') + '"'
    return text


def _generate_csv_text(
    rng: random.Random, days: list[datetime.date], faulty: bool
) -> str:
    headers = {**HEADERS, "remarks": "Remarks, free", "lookalike": "date"}
    column_order = rng.sample(
        list(headers), len(headers) - (faulty and rng.random() < 0.3)
    )
    lines = [[_format_csv_field(rng, headers[name]) for name in column_order]]
    for _ in range(rng.randrange(1, 25)):
        fields = {
            **_generate_core_fields(rng, rng.choice(days[:3])),
            "remarks": rng.choice(['a,"b"', "c"]),
        }
        if faulty and rng.random() < 0.4:
            _corrupt_fields(rng, fields)
            fields["good_units"] = rng.choice(_EDGE_CASE_NUMBERS)
        cells = [_format_csv_field(rng, fields.get(name)) for name in column_order]
        lines.append(
            rng.choice([cells] * 8 + [cells + ["x"], []] + [cells[:6], [" "]] * faulty)
        )
    line_end = rng.choice(["\n", "\r\n"])
    prefix = rng.choice(["", "\N{BYTE ORDER MARK}"]) + rng.choice(["", line_end])
    return prefix + line_end.join(map(",".join, lines)) + rng.choice(["", line_end])


def _generate_exports(rng: random.Random, days: list[datetime.date]) -> list[dict]:
    texts = [_generate_csv_text(rng, days, faulty=i % 2 == 1) for i in range(16)]
    texts += [texts[0], texts[0], "", "", "\r\n\n", ",".join(HEADERS.values())]
    return _rows_to_dicts(
        EXPORTS,
        (
            (100 + 3 * n, f"area{n % 15}.csv", SIGNAL_START_TIME, text)
            for n, text in enumerate(texts)
        ),
    )


def _generate_signals(rng: random.Random) -> list[dict]:
    rows = []
    for machine_id in ("MC0", "MC0", "MC0", "MC10", "mc2", "UNRATED", "N1", None):
        timestamp = SIGNAL_START_TIME
        for _ in range(100):
            minutes = rng.choice(
                [0, 5, 10, 15, 15, 20, 20, 30, 45, rng.choice([20, 600])]
            )
            timestamp += datetime.timedelta(minutes=minutes)
            jitter = datetime.timedelta(
                microseconds=rng.choice([0, 0, 0, 1, -1, 250_000])
            )
            temperature = rng.choice([45.0, 46.5, -999.0, float("nan"), None])
            rows.append(
                {
                    "machine_id": machine_id,
                    "event_time": rng.choice([timestamp + jitter] * 30 + [None]),
                    "received_at": timestamp,
                    "run_state": rng.choice(
                        ["RUNNING", "STOPPED"] * 4 + ["OFF", "stopped", None]
                    ),
                    "stop_reason": rng.choice(
                        ["Tool Change", "Power Failure", None, None]
                    ),
                    "good_units": rng.choice([0, 9, 12, None, INT32_MAX]),
                    "defective_units": rng.choice([0, 1, None]),
                    "sensors": rng.choice([{"temperature_c": temperature}, None]),
                }
            )
    rng.shuffle(rows)
    rows = [{"signal_id": signal_id, **row} for signal_id, row in enumerate(rows)]
    return rows + rng.choices(rows, k=120)


def _generate_selections() -> list[dict]:
    selections = [
        None,
        [],
        [None],
        ["nobody"],
        ["IDLE"],
        ["MC0"],
        ["MC0"],
        ["CANCELS"],
        ["UNRATED"],
    ]
    selections += [
        ["MC2", None, "MC2", "mc10", "IDLE"],
        [machine[1] for machine in _MACHINES],
    ]
    return _rows_to_dicts(SELECTIONS, enumerate(selections))

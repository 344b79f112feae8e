"""Table definitions for the plant's source feeds and the star schema built from them."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

_VARCHAR_PATTERN = re.compile(r"VARCHAR\((\d+)\)", re.IGNORECASE)


def get_max_length(sql_type: str) -> int | None:
    """Return the maximum length of a VARCHAR type, or None for any other type."""
    match = _VARCHAR_PATTERN.fullmatch(sql_type)
    return int(match.group(1)) if match else None


@dataclass(frozen=True)
class Partition:
    """A partition column, derived from a SQL expression at write time."""

    name: str
    sql_type: str
    expression: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, keys and partitioning."""

    name: str
    columns: Mapping[str, str]
    natural_key: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    partitions: tuple[Partition, ...] = ()
    # Files are sorted by these columns to enable data skipping when filtering on them.
    clustering: tuple[str, ...] = ()

    @property
    def primary_key(self) -> str:
        """The first column, which is the primary key in star schema tables."""
        return next(iter(self.columns))

    @property
    def partition_names(self) -> list[str]:
        """The partition column names, outermost first."""
        return [partition.name for partition in self.partitions]

    @property
    def stored_columns(self) -> list[str]:
        """The data columns followed by the partition expressions, in positional insert order."""
        partition_exprs = (
            f"{partition.expression} AS {partition.name}"
            for partition in self.partitions
        )
        return [*self.columns, *partition_exprs]

    @property
    def text_limits(self) -> dict[str, int]:
        """The maximum length of each VARCHAR column."""
        limits = {
            name: get_max_length(sql_type) for name, sql_type in self.columns.items()
        }
        return {name: limit for name, limit in limits.items() if limit is not None}

    @property
    def read_schema(self) -> str:
        """The DDL schema for file readers, which require STRING in place of VARCHAR."""
        return ", ".join(
            f"{name} {_VARCHAR_PATTERN.sub('STRING', sql_type)}"
            for name, sql_type in self.columns.items()
        )


MACHINE = Table(
    "dim_machine",
    {
        "machine_sk": "BIGINT",
        "machine_id": "VARCHAR(10)",
        "machine_name": "VARCHAR(50)",
        "machine_type": "VARCHAR(50)",
        "theoretical_max_output": "INT",
    },
    natural_key=("machine_id",),
)
MACHINE_ATTRIBUTES = ("machine_name", "machine_type", "theoretical_max_output")

SHIFT = Table(
    "dim_shift",
    {
        "shift_sk": "BIGINT",
        "shift_name": "VARCHAR(20)",
        "shift_start_time": "STRING",
        "shift_end_time": "STRING",
    },
    natural_key=("shift_name",),
)

REASON = Table(
    "dim_downtime_reason",
    {
        "reason_sk": "BIGINT",
        "reason_name": "VARCHAR(50)",
        "reason_category": "VARCHAR(30)",
        "controllable": "BOOLEAN",
    },
    natural_key=("reason_name",),
)

DATE = Table(
    "dim_date",
    {
        "date_key": "BIGINT",
        "full_date": "DATE",
        "day_num": "INT",
        "month_num": "INT",
        "month_name": "VARCHAR(15)",
        "quarter_num": "INT",
        "year_num": "INT",
        "week_num": "INT",
        "weekday_num": "INT",
        "weekday_name": "VARCHAR(15)",
    },
    natural_key=("full_date",),
)

DIMENSIONS = (MACHINE, SHIFT, REASON, DATE)

# Additive measures: fact column name -> source record field name.
MEASURES = {
    "planned_time_min": "planned_time_min",
    "run_time_min": "run_time_min",
    "downtime_min": "downtime_min",
    "actual_output": "actual_output_units",
    "good_units": "good_units",
    "defective_units": "defective_units",
}

FACT = Table(
    "fact_oee_daily",
    {
        "fact_sk": "BIGINT",
        "date_key": "BIGINT",
        "machine_sk": "BIGINT",
        "shift_sk": "BIGINT",
        "reason_sk": "BIGINT",
        **dict.fromkeys(MEASURES, "INT"),
    },
    natural_key=("date_key", "machine_sk", "shift_sk"),
    foreign_keys={dimension.primary_key: dimension.name for dimension in DIMENSIONS},
    partitions=(Partition("month_key", "BIGINT", "date_key DIV 100"),),
    clustering=("machine_sk",),
)
FACT_KEYS = (*FACT.natural_key, "reason_sk")

# In load order: dimensions come before the fact table that references them.
STAR_TABLES = (*DIMENSIONS, FACT)

# Source record fields that are loaded into the warehouse.
CORE_FIELDS = {
    "prod_date": "STRING",
    "machine_id": "STRING",
    "machine_name": "STRING",
    "machine_type": "STRING",
    "theoretical_max_output": "INT",
    "shift_name": "STRING",
    "planned_time_min": "INT",
    "run_time_min": "INT",
    "downtime_min": "INT",
    "downtime_reason": "STRING",
    "actual_output_units": "INT",
    "good_units": "INT",
    "defective_units": "INT",
}
BUSINESS_KEY = ("prod_date", "machine_id", "shift_name")

# Maximum length of each source text field, taken from its target warehouse column.
RECORD_TEXT_LIMITS = {
    **MACHINE.text_limits,
    "shift_name": SHIFT.text_limits["shift_name"],
    "downtime_reason": REASON.text_limits["reason_name"],
}

RECORDS = Table(
    "production_records",
    {
        "record_id": "BIGINT",
        "received_at": "TIMESTAMP_NTZ",
        **CORE_FIELDS,
        "month_text": "STRING",
        "weekday_text": "STRING",
        "stated_availability": "DOUBLE",
        "stated_performance": "DOUBLE",
        "stated_quality": "DOUBLE",
        "stated_oee": "DOUBLE",
        "crew_code": "STRING",
        "remarks": "STRING",
    },
    natural_key=BUSINESS_KEY,
)

EXPORTS = Table(
    "export_files",
    {
        "file_id": "BIGINT",
        "file_name": "STRING",
        "landed_at": "TIMESTAMP_NTZ",
        "csv_text": "STRING",
    },
)

SIGNALS = Table(
    "machine_signals",
    {
        "signal_id": "BIGINT",
        "machine_id": "STRING",
        "event_time": "TIMESTAMP_NTZ",
        "received_at": "TIMESTAMP_NTZ",
        "run_state": "STRING",
        "stop_reason": "STRING",
        "good_units": "INT",
        "defective_units": "INT",
        "sensors": "STRUCT<temperature_c: DOUBLE, vibration_mm_s: DOUBLE>",
    },
)

# Archived signals, at roughly hourly granularity.
SIGNAL_HISTORY = Table(
    "signal_history",
    {
        name: sql_type
        for name, sql_type in SIGNALS.columns.items()
        if name != "received_at"
    },
)

SELECTIONS = Table(
    "slicer_selections", {"selection_id": "BIGINT", "machine_ids": "ARRAY<STRING>"}
)

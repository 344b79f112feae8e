"""Helpers for plant-local timestamps and shift boundaries.

Timestamps are bucketed with ``window``. Spark's truncation functions convert through the session
time zone, and would move a local timestamp that falls in a daylight-saving gap.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.columns import ColumnOrName
from shiftledger.rules import SHIFTS

SHIFT_MINUTES = 24 * 60 // len(SHIFTS)

_START_HOURS = {
    name: datetime.time.fromisoformat(start).hour for _, name, start, _ in SHIFTS
}


def minutes(count: int) -> Column:
    """Return an interval literal of ``count`` minutes for timestamp arithmetic."""
    return F.lit(datetime.timedelta(minutes=count))


def to_seconds(duration: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return duration.cast("decimal(20, 6)").cast("double")


def shift_window(timestamp: ColumnOrName) -> Column:
    """Return the ``start`` and exclusive ``end`` of the shift containing the timestamp."""
    first_start_hour = min(_START_HOURS.values())
    return F.window(
        timestamp, f"{SHIFT_MINUTES} minutes", startTime=f"{first_start_hour} hours"
    )


def shift_slot(start: ColumnOrName) -> list[Column]:
    """Derive ``full_date`` and ``shift_name`` from a shift's start timestamp.

    A night shift is assigned to the date on which it starts.
    """
    names_by_hour = F.map_from_arrays(
        F.lit(list(_START_HOURS.values())), F.lit(list(_START_HOURS))
    )
    return [
        F.to_date(start).alias("full_date"),
        names_by_hour[F.hour(start)].alias("shift_name"),
    ]

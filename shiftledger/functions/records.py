"""Row-level validation predicates for flat shift records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.columns import all_of, all_present, any_of
from shiftledger.rules import PLAUSIBLE_RANGES
from shiftledger.schema import MACHINE, MACHINE_ATTRIBUTES, MEASURES


def within_length_limits(max_lengths: Mapping[str, int]) -> Column:
    """Return true where no string column exceeds its maximum length in code points."""
    return all_of(
        F.length(column) <= max_length for column, max_length in max_lengths.items()
    )


def has_machine_attributes() -> Column:
    """Return true where the machine id, name, type and maximum output are all non-null."""
    return all_present(["machine_id", *MACHINE_ATTRIBUTES])


def is_valid_machine() -> Column:
    """Return true where the machine fields satisfy the machine dimension's constraints."""
    return has_machine_attributes() & within_length_limits(MACHINE.text_limits)


def has_all_measures() -> Column:
    """Return true where all six measures are non-null."""
    return all_present(MEASURES.values())


def is_implausible() -> Column:
    """Return true where any measure is out of range; null where none is but one is null."""
    return any_of(
        ~F.col(column).between(*bounds) for column, bounds in PLAUSIBLE_RANGES.items()
    )

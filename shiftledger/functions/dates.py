"""Strict parsing of production dates and derived calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d\z"


def parse_iso_date(column: str = "prod_date") -> Column:
    """Parse a strict yyyy-MM-dd date; null for other formats and invalid dates.

    A plain cast would also accept whitespace, single-digit fields and a trailing time of day.
    """
    date_string = F.col(column)
    return F.when(date_string.rlike(_ISO_DATE_PATTERN), date_string.try_cast("date"))


def month_key(date_column: str = "full_date") -> Column:
    """Return the month as a yyyyMM integer key."""
    return F.year(date_column).cast("bigint") * 100 + F.month(date_column)


def date_key(date_column: str = "full_date") -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return month_key(date_column) * 100 + F.day(date_column)


def year_month(date_column: str = "full_date") -> Column:
    """Format the date as yyyy-MM."""
    return F.date_format(date_column, "yyyy-MM")


def month_name(date_column: str = "full_date") -> Column:
    """Return the full English month name."""
    return F.date_format(date_column, "MMMM")


def weekday_name(date_column: str = "full_date") -> Column:
    """Return the full English weekday name."""
    return F.date_format(date_column, "EEEE")


def calendar_attributes(date_column: str = "full_date") -> list[Column]:
    """Return the date dimension columns, using the ISO week but the calendar year."""
    return [
        date_key(date_column).alias("date_key"),
        F.col(date_column).alias("full_date"),
        F.day(date_column).alias("day_num"),
        F.month(date_column).alias("month_num"),
        month_name(date_column).alias("month_name"),
        F.quarter(date_column).alias("quarter_num"),
        F.year(date_column).alias("year_num"),
        F.weekofyear(date_column).alias("week_num"),
        (F.weekday(date_column) + 1).alias("weekday_num"),
        weekday_name(date_column).alias("weekday_name"),
    ]

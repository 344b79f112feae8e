"""Edge case tests for the column expression helpers."""

import datetime

import pytest
from pyspark.sql import functions as F

from shiftledger.functions import clock, dates, measures
from shiftledger.functions.text import quoted, string_literal
from shiftledger.operators.frames import create_constant_df
from tests.support import values


@pytest.mark.parametrize("limit", [-3.0, 0.0, 0.1, 60.0, 80.0])
def test_threshold_checks_match_rounding_to_four_decimals(spark, limit):
    boundary_values = [limit + step * 7e-6 for step in range(-20, 21)]
    value = F.col("value")
    comparisons = values(
        create_constant_df(spark, "value DOUBLE", zip([*boundary_values, None])),
        measures.is_above(value, limit).eqNullSafe(
            measures.round_for_comparison(value) > limit
        ),
        measures.is_below(value, limit).eqNullSafe(
            measures.round_for_comparison(value) < limit
        ),
    )
    assert set(comparisons) == {(True, True)}


def test_yellow_oee_band_bounds_are_inclusive(spark):
    expected_bands = {
        59.9999: "Red",
        59.99996: "Yellow",
        75.00004: "Yellow",
        75.0001: "Green",
        None: None,
    }
    oee_df = create_constant_df(spark, "oee_pct DOUBLE", zip(expected_bands))
    assert (
        dict(oee_df.select("oee_pct", measures.oee_band()).collect()) == expected_bands
    )


def test_calendar_attributes_match_python_across_year_ends_and_leap_days(spark):
    days = [
        datetime.date(2019, 12, 20) + datetime.timedelta(offset)
        for offset in range(1900)
    ]
    date_strings_df = create_constant_df(
        spark, "prod_date STRING", [(day.isoformat(),) for day in days]
    )
    calendar_df = date_strings_df.withColumn("full_date", dates.parse_iso_date())
    assert values(calendar_df, *dates.calendar_attributes()) == [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.day,
            day.month,
            f"{day:%B}",
            (day.month + 2) // 3,
            day.year,
            day.isocalendar().week,
            day.isoweekday(),
            f"{day:%A}",
        )
        for day in days
    ]


def test_timestamp_maps_to_most_recently_started_shift(spark):
    expected_shifts = {
        "2024-03-30 05:59:59.999999": ("2024-03-29", "Night"),
        "2024-03-30 06:00:00": ("2024-03-30", "Morning"),
        "2024-03-30 14:00:00": ("2024-03-30", "Afternoon"),
        # This hour is a DST gap in the test time zone, but plant time does not observe DST.
        "2024-03-31 02:30:00": ("2024-03-30", "Night"),
        "1969-12-31 21:59:59": ("1969-12-31", "Afternoon"),
    }
    times_df = create_constant_df(spark, "time STRING", zip(expected_shifts))
    shifts_df = times_df.withColumn(
        "shift", clock.shift_window(F.col("time").cast("timestamp_ntz"))
    )
    actual = values(shifts_df, "time", *clock.shift_slot("shift.start"))
    assert {time: (str(date), name) for time, date, name in actual} == expected_shifts


def test_durations_preserve_microsecond_precision(spark):
    duration = clock.minutes(480) - F.lit(datetime.timedelta(microseconds=1))
    (seconds,) = spark.range(1).select(clock.to_seconds(duration)).first()
    assert seconds == 28799.999999


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "${spark.app.name}", "`tick`", "换刀", ""]
)
def test_quoted_literals_and_identifiers_round_trip(spark, text):
    assert spark.sql(f"SELECT {string_literal(text)}").first()[0] == text
    assert spark.range(1).toDF(f"a.{text}").select(quoted(f"a.{text}")).columns == [
        f"a.{text}"
    ]

"""Production schedule generation and completeness checks for the fact table.

A slot is a (date, shift) pair. Sundays and Saturday nights are unscheduled. Scheduled slots have a
global sequence number, so they can be counted and compared arithmetically without materializing
every machine's schedule.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shiftledger.functions.measures import percent
from shiftledger.operators.frames import (
    create_constant_df,
    few_rows,
    get_shuffle_partitions,
)
from shiftledger.operators.joins import broadcast_if_small, lookup_join
from shiftledger.rules import NIGHT
from shiftledger.schema import SHIFT
from shiftledger.star import Star

_SATURDAY, _SUNDAY = 5, 6
_FIRST_MONDAY = datetime.date(1970, 1, 5)
# Slots per bitmap. Kept below 64 so that bitmap arithmetic cannot overflow.
_WORD_BITS = 60


def collect_sorted_shifts(shifts: DataFrame) -> list[Row]:
    """Collect the shift dimension rows, sorted by start time."""
    rows = few_rows(shifts.select(*SHIFT.columns))
    return sorted(rows, key=lambda shift: (shift.shift_start_time, shift.shift_sk))


class ShiftSchedule:
    """The weekly pattern of scheduled slots for a shift dimension.

    ``pattern`` has one row per ``weekday`` and shift. Its ``place`` column is the zero-based index
    among the week's scheduled slots, or null if the slot is unscheduled.
    """

    def __init__(self, shifts: DataFrame):
        sorted_shifts = collect_sorted_shifts(shifts)
        slots = [(weekday, shift) for weekday in range(7) for shift in sorted_shifts]
        self._week = [
            (weekday, shift)
            for weekday, shift in slots
            if weekday != _SUNDAY and (weekday, shift.shift_name) != (_SATURDAY, NIGHT)
        ]
        index_by_slot = {slot: index for index, slot in enumerate(self._week)}
        self.pattern = create_constant_df(
            shifts.sparkSession,
            f"weekday INT, {SHIFT.read_schema}, place INT",
            [
                (weekday, *shift, index_by_slot.get((weekday, shift)))
                for weekday, shift in slots
            ],
        )

    def slots_before_week(self, date: Column) -> Column:
        """Return the first slot number in the date's week. Add ``place`` to get any other slot."""
        return F.floor(F.datediff(date, F.lit(_FIRST_MONDAY)) / 7) * len(self._week)

    def slots_between(self, start_date: Column, end_date: Column) -> Column:
        """Count the scheduled slots between two dates, inclusive."""
        return self._slots_before(F.date_add(end_date, 1)) - self._slots_before(
            start_date
        )

    def date_of(self, slot_no: Column) -> Column:
        """Return the date for a slot number."""
        weekday = self._by_place([weekday for weekday, _ in self._week], slot_no)
        day_offset = F.floor(slot_no / len(self._week)) * 7 + weekday
        return F.date_add(F.lit(_FIRST_MONDAY), day_offset.cast("int"))

    def shift_of(self, slot_no: Column) -> Column:
        """Return the shift name for a slot number."""
        return self._by_place(
            [shift.shift_name for _, shift in self._week], slot_no
        ).cast("string")

    def _by_place(self, values: list, slot_no: Column) -> Column:
        return F.get(F.lit(values), F.pmod(slot_no, len(self._week)).cast("int"))

    def _slots_before(self, date: Column) -> Column:
        weekday_offsets = [
            sum(day < weekday for day, _ in self._week) for weekday in range(7)
        ]
        return self.slots_before_week(date) + F.get(
            F.lit(weekday_offsets), F.weekday(date)
        )


def production_schedule(
    machines: DataFrame,
    shifts: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
) -> DataFrame:
    """Generate one row per machine and scheduled shift in a date range, with start and end times."""
    if end_date < start_date:
        raise ValueError(
            f"the period ends on {end_date}, before its first day {start_date}"
        )

    def make_timestamp(date: Column, time: Column) -> Column:
        return F.concat_ws(" ", date, time).cast("timestamp_ntz")

    day = F.col("full_date")
    start_time = F.col("shift_start_time")
    end_time = F.col("shift_end_time")
    slot = F.struct(
        "full_date",
        "shift_name",
        make_timestamp(day, start_time).alias("shift_start"),
        make_timestamp(
            F.date_add(day, (end_time <= start_time).cast("int")), end_time
        ).alias("shift_end"),
    )
    # All machines share a single array, which holds at most three slots per day.
    period_slots = (
        machines.sparkSession.tvf.explode(
            F.sequence(F.lit(start_date), F.lit(end_date))
        )
        .toDF("full_date")
        .withColumn("weekday", F.weekday(day))
        .join(ShiftSchedule(shifts).pattern.filter(F.isnotnull("place")), "weekday")
        .select(F.collect_list(slot))
    )
    # Repartition first, because each machine explodes into hundreds of rows.
    repartitioned = machines.select("machine_id").repartition(
        get_shuffle_partitions(machines), "machine_id"
    )
    return repartitioned.withColumn("slots", period_slots.scalar()).select(
        "machine_id", F.inline("slots")
    )


def schedule_coverage(star: Star) -> DataFrame:
    """Count missing, unscheduled and duplicate shifts per machine and month in service.

    A machine is in service from its first fact to its last, including any months without facts.
    """
    schedule = ShiftSchedule(star.shifts)
    month_window = Window.partitionBy("machine_sk").orderBy("reported_month")
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_end = F.date_sub(F.lead("reported_month").over(month_window), 1)
    in_service = _monthly_slot_counts(star, schedule).withColumns(
        {
            "service_start": F.min("first_date").over(unbounded_window),
            "service_end": F.max("last_date").over(unbounded_window),
            "silent_until": F.coalesce(gap_end, "reported_month"),
        }
    )
    gap_filled_months = F.sequence(
        "reported_month", "silent_until", F.expr("INTERVAL 1 MONTH")
    )
    monthly = _with_machine_id(in_service, star).withColumn(
        "month", F.explode(gap_filled_months)
    )
    scheduled_slots = schedule.slots_between(
        F.greatest("month", "service_start"),
        F.least(F.last_day("month"), "service_end"),
    )

    def count_or_zero(count_col: str) -> Column:
        return F.when(
            F.col("month") == F.col("reported_month"), F.col(count_col)
        ).otherwise(0)

    return monthly.withColumn("scheduled_slots", scheduled_slots).select(
        "machine_id",
        F.year("month").alias("year_num"),
        F.month("month").alias("month_num"),
        "scheduled_slots",
        (F.col("scheduled_slots") - count_or_zero("covered_slots")).alias(
            "missing_slots"
        ),
        count_or_zero("unscheduled_slots").alias("unscheduled_slots"),
        count_or_zero("surplus_facts").alias("surplus_facts"),
        percent(count_or_zero("covered_slots"), "scheduled_slots").alias(
            "coverage_pct"
        ),
    )


def schedule_gaps(star: Star) -> DataFrame:
    """Find each machine's ranges of missing scheduled shifts between two reported shifts."""
    schedule = ShiftSchedule(star.shifts)
    run_window = Window.partitionBy("machine_sk").orderBy("run_start")
    first_slot = F.col("first_slot")
    last_slot = F.col("last_slot")
    gaps = _reported_slot_ranges(star, schedule).select(
        "machine_sk",
        (F.lag("run_end").over(run_window) + 1).alias("first_slot"),
        (F.col("run_start") - 1).alias("last_slot"),
    )
    return _with_machine_id(gaps.filter(first_slot <= last_slot), star).select(
        "machine_id",
        schedule.date_of(first_slot).alias("first_date"),
        schedule.shift_of(first_slot).alias("first_shift"),
        schedule.date_of(last_slot).alias("last_date"),
        schedule.shift_of(last_slot).alias("last_shift"),
        (last_slot - first_slot + 1).alias("missing_slots"),
    )


def _facts_with_slots(
    star: Star, schedule: ShiftSchedule, **date_attributes: Column
) -> DataFrame:
    """Return facts with a matching date and shift, adding ``slot_no`` (null if unscheduled)."""
    dates = star.dates.withColumns(
        {
            "weekday": F.weekday("full_date"),
            "week_opens": schedule.slots_before_week(F.col("full_date")),
            **date_attributes,
        }
    )
    with_dates = lookup_join(star.facts, dates, ["date_key"], "inner")
    with_schedule = lookup_join(
        with_dates, schedule.pattern, ["weekday", "shift_sk"], "inner"
    )
    return with_schedule.withColumn("slot_no", F.col("week_opens") + F.col("place"))


def _monthly_slot_counts(star: Star, schedule: ShiftSchedule) -> DataFrame:
    """Count covered slots, unscheduled slots and duplicate facts per machine and reported month."""
    # A day-of-month bitmap gives a distinct slot count without shuffling one row per slot.
    facts = _facts_with_slots(
        star,
        schedule,
        reported_month=F.trunc("full_date", "month"),
        day_bit=_bit_mask(F.day("full_date")),
    )
    is_scheduled = F.isnotnull("slot_no")
    per_shift = facts.groupBy("machine_sk", "reported_month", "shift_sk").agg(
        F.count("*").alias("facts"),
        F.bit_or("day_bit").alias("all_days"),
        F.bit_or(F.when(is_scheduled, F.col("day_bit")).otherwise(0)).alias(
            "scheduled_days"
        ),
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
    )
    reported_slots = F.sum(F.bit_count("all_days"))
    covered_slots = F.sum(F.bit_count("scheduled_days"))
    # Repartition by machine so this aggregation and the caller's windows share one shuffle.
    return (
        per_shift.repartition("machine_sk")
        .groupBy("machine_sk", "reported_month")
        .agg(
            covered_slots.alias("covered_slots"),
            (reported_slots - covered_slots).alias("unscheduled_slots"),
            (F.sum("facts") - reported_slots).alias("surplus_facts"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def _reported_slot_ranges(star: Star, schedule: ShiftSchedule) -> DataFrame:
    """Return each machine's scheduled slots with facts as runs from ``run_start`` to ``run_end``.

    Slots are packed into bitmaps before the shuffle. Runs are split at bitmap boundaries, so two
    runs may be adjacent.
    """
    bit_position = F.pmod("slot_no", _WORD_BITS)
    bitmaps = (
        _facts_with_slots(star, schedule)
        .filter(F.isnotnull("place"))
        .groupBy("machine_sk", (F.col("slot_no") - bit_position).alias("word_start"))
        .agg(F.bit_or(_bit_mask(bit_position)).alias("bits"))
    )
    bits, offset = F.col("bits"), F.col("offset")
    run_start_bits = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    # Adding a run's lowest bit propagates a carry that clears exactly the bits of that run.
    run_length = F.bit_count(bits.bitwiseAND(F.bitwise_not(bits + _bit_mask(offset))))
    run_start = F.col("word_start") + offset
    return (
        bitmaps.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)))
        )
        .filter(F.getbit(run_start_bits, offset) == 1)
        .withColumns({"run_start": run_start, "run_end": run_start + run_length - 1})
    )


def _with_machine_id(df: DataFrame, star: Star) -> DataFrame:
    machine_lookup = star.machines.select("machine_sk", "machine_id")
    return df.join(broadcast_if_small(machine_lookup), "machine_sk")


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))

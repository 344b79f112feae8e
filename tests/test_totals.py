"""Totals at any grain match a plain SQL join and sum, with or without broadcasting dim_machine."""

import pytest

from shiftledger.analytics.totals import measure_totals, roll_up
from shiftledger.schema import DIMENSIONS
from shiftledger.sources.tables import read_star
from tests.support import assert_same_rows, fetch_sql_rows

SUM_COLUMNS = ("facts", "good_units", "ideal_output")

# The dimension joins each grain requires in addition to the machine dimension.
GRAINS = {
    (): "",
    ("reason_category",): "JOIN dim_downtime_reason USING (reason_sk)",
    ("machine_type", "shift_name"): "JOIN dim_shift USING (shift_sk)",
    ("machine_id", "quarter_num", "reason_name", "controllable"): """
        JOIN dim_date USING (date_key) JOIN dim_downtime_reason USING (reason_sk)""",
}


def assert_totals_match_sql(spark, data_dir, grain):
    totals = measure_totals(read_star(spark, data_dir), grain)
    select_list = ", ".join([*grain, "count(*)", "sum(good_units)", "sum(ideal)"])
    query = f"SELECT {select_list} FROM $rated_facts {GRAINS[grain]} GROUP BY ALL"
    assert_same_rows(
        totals.select(*grain, *SUM_COLUMNS).collect(), fetch_sql_rows(query, data_dir)
    )


@pytest.mark.parametrize("grain", GRAINS)
def test_totals_match_sql_with_machine_broadcast(spark, awkward_dir, grain):
    assert_totals_match_sql(spark, awkward_dir, grain)


@pytest.mark.parametrize("grain", GRAINS)
def test_totals_match_sql_without_machine_broadcast(
    spark, awkward_dir, as_if_large, grain
):
    assert_totals_match_sql(spark, awkward_dir, grain)


def test_fine_grained_totals_roll_up_to_plant_totals(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    weekly_totals = measure_totals(
        star, ["machine_id", "week_start", "shift_name"], DIMENSIONS
    )
    plant_totals = measure_totals(star, matching=DIMENSIONS)
    assert_same_rows(
        roll_up(weekly_totals, []).select(*plant_totals.columns).collect(),
        plant_totals.collect(),
    )

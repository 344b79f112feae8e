"""Test the models against brute-force reference fits and on holdout data."""

import datetime
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shiftledger.models import (
    breakdown_life,
    breakdown_risk,
    forecast,
    loss_profiles,
    reason_imputation,
    sensor_anomalies,
)
from shiftledger.operators.frames import create_constant_df
from shiftledger.plans import predictions
from shiftledger.rules import BREAKDOWN, REASONS
from shiftledger.schema import FACT, MACHINE, RECORDS, SIGNALS
from shiftledger.sources.tables import read_star
from tests.support import (
    make_df,
    get_fixture_dir,
    records,
    measure_shuffle_rows,
    fetch_sql_rows,
    values,
)


def with_changed_facts(star, **overrides):
    columns = {column: F.expr(expression) for column, expression in overrides.items()}
    return star.replacing(FACT, star.facts.withColumns(columns))


def test_factor_effects_match_dense_least_squares_fit(spark, awkward_dir):
    factors = ["machine", "shift", "weekday", "month"]
    query = """SELECT machine_id, shift_name, weekday_name, strftime(full_date, '%Y-%m'),
                      1e2 * good_units / theoretical_max_output
               FROM $rated_facts JOIN dim_date USING (date_key) JOIN dim_shift USING (shift_sk)
               WHERE planned_time_min > 0 AND theoretical_max_output > 0"""
    facts = pd.DataFrame(fetch_sql_rows(query, awkward_dir), columns=[*factors, "oee"])
    design_matrix = pd.get_dummies(facts[factors], dtype=float)
    coefficients = dict(
        zip(
            design_matrix.columns,
            np.linalg.lstsq(design_matrix, facts.oee, rcond=None)[0],
        )
    )
    expected = {}
    for factor in factors:
        effect = (f"{factor}_" + facts[factor]).map(coefficients)
        adjusted = facts.assign(adjusted=facts.oee.mean() + effect - effect.mean())
        for level, group in adjusted.groupby(factor):
            expected[factor, level] = pytest.approx(
                [len(group), group.oee.mean(), group.adjusted.mean()]
            )
    actual = predictions.oee_factor_effects(spark, awkward_dir).collect()
    assert {(factor, level): metrics for factor, level, *metrics in actual} == expected


def get_lifetimes_by_type(data_dir):
    query = """SELECT machine_type, machine_id, sum(run_time_min) / 60,
                      bool_or(reason_name = 'Unplanned Breakdown')
               FROM $wide_facts
               GROUP BY machine_type, machine_id, full_date, shift_start_time
               ORDER BY machine_id, full_date, shift_start_time"""
    lifetimes = {}
    for (machine_type, _), slots in itertools.groupby(
        fetch_sql_rows(query, data_dir), lambda slot: slot[:2]
    ):
        intervals = [[0.0, False]]
        for _, _, hours, failed in slots:
            intervals[-1] = [intervals[-1][0] + hours, failed]
            intervals += [[0.0, False]] * failed
        lifetimes.setdefault(machine_type, []).extend(
            interval for interval in intervals[1:] if interval[0] > 1e-9
        )
    return {
        machine_type: np.array(intervals).T
        for machine_type, intervals in lifetimes.items()
        if intervals
    }


def log_likelihood(hours, failed, shape, scale):
    log_hazard = np.log(shape / scale) + (shape - 1) * np.log(hours / scale)
    return np.sum(failed * log_hazard - (hours / scale) ** shape)


def assert_maximizes_likelihood(fit, hours, failed):
    fitted_log_likelihood = log_likelihood(hours, failed, fit.shape, fit.scale_hours)
    for a, b in [(1.0001, 1), (0.9999, 1), (1, 1.0001), (1, 0.9999)]:
        assert (
            log_likelihood(hours, failed, fit.shape * a, fit.scale_hours * b)
            < fitted_log_likelihood
        )


def test_weibull_fit_maximizes_censored_likelihood(spark, awkward_dir):
    lifetimes = get_lifetimes_by_type(awkward_dir)
    fits = predictions.breakdown_life_fit(spark, awkward_dir).collect()
    assert {fit.machine_type for fit in fits} == set(lifetimes)
    for fit in fits:
        hours, failed = lifetimes[fit.machine_type]
        assert (fit.failed_lives, fit.censored_lives) == (
            failed.sum(),
            (1 - failed).sum(),
        )
        assert_maximizes_likelihood(fit, hours, failed)


def test_weibull_fit_handles_extreme_lifetimes_and_insufficient_data(spark):
    lifetimes = {
        "like clockwork": [(100_000, True), (100_001, True), (5, False)],
        "erratic": [(1, True), (10**12, True), (10**15, False)],
        "one length": [(600, True), (600, True), (900, False)],
        "never failed": [(600, False)],
    }
    rows = [
        (machine_type, *sample)
        for machine_type, samples in lifetimes.items()
        for sample in samples
    ]
    df = create_constant_df(
        spark, "machine_type STRING, run_min BIGINT, failed BOOLEAN", rows
    )
    fits = {fit.machine_type: fit for fit in breakdown_life.fit_weibull(df).collect()}
    assert fits["one length"][1:] == (2, 1, None, None)
    assert fits["never failed"][1:] == (0, 1, None, None)
    for machine_type in ("like clockwork", "erratic"):
        minutes, failed = np.array(lifetimes[machine_type], dtype=float).T
        assert_maximizes_likelihood(fits[machine_type], minutes / 60, failed)


def test_breakdown_risk_beats_constant_baseline_on_holdout(spark, plant_dir, namespace):
    scores = predictions.breakdown_risk_model(spark, plant_dir, namespace).toPandas()
    assert (scores.full_date.max() - scores.full_date.min()).days == 59
    assert scores.risk.between(0, 1).all()
    n_positive = scores.broke_down.sum()
    n_negative = (~scores.broke_down).sum()
    auc = (
        scores.risk.rank()[scores.broke_down].mean() - (n_positive + 1) / 2
    ) / n_negative
    metrics = namespace.read("breakdown_risk_quality").first()
    assert auc > 0.65 and metrics.roc_auc == pytest.approx(auc, abs=1e-3)
    assert metrics.mean_squared_error == pytest.approx(
        ((scores.risk - scores.broke_down) ** 2).mean()
    )
    assert metrics.mean_squared_error < metrics.baseline_mean_squared_error


def test_breakdown_risk_detects_failure_prone_machine_in_edge_case_data(
    spark, awkward_dir, namespace
):
    reason_expr = "CASE WHEN fact_sk % IF(machine_sk = 2, 2, 100) = 0 THEN 1 ELSE 2 + fact_sk % 7 END"
    star = with_changed_facts(read_star(spark, awkward_dir), reason_sk=reason_expr)
    scores = breakdown_risk.backtest_risk_model(star, namespace).toPandas()
    query = """SELECT DISTINCT machine_id, full_date
               FROM $rated_facts JOIN dim_date USING (date_key)
               WHERE fact_sk % if(machine_sk = 2, 2, 100) = 0 OR fact_sk % 7 < 6
               QUALIFY full_date > max(full_date) OVER () - 60"""
    assert sorted(zip(scores.machine_id, scores.full_date)) == sorted(
        fetch_sql_rows(query, awkward_dir)
    )
    positives, negatives = (
        scores.risk[scores.broke_down == label].to_numpy() for label in (True, False)
    )
    assert (positives[:, None] > negatives).mean() > 0.8


def test_risk_features_do_not_leak_same_day_or_future_data(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    star_with_breakdowns = with_changed_facts(
        star, reason_sk="IF(date_key >= 20240410 AND reason_sk < 8, 1, reason_sk)"
    )

    def collect_features_through_cutoff(input_star):
        features_df = breakdown_risk.build_risk_features(input_star).where(
            "full_date <= '2024-04-10'"
        )
        return values(features_df.drop("broke_down"))

    expected = collect_features_through_cutoff(star)
    actual = collect_features_through_cutoff(star_with_breakdowns)
    assert expected and expected == actual


def test_forecast_halves_mae_of_plant_mean_baseline(spark, plant_dir, namespace):
    query = """SELECT machine_id, date_trunc('week', full_date)::DATE AS week, $oee AS oee
               FROM $rated_facts JOIN dim_date USING (date_key)
               GROUP BY ALL HAVING oee IS NOT NULL"""
    weekly = pd.DataFrame(
        fetch_sql_rows(query, plant_dir), columns=["machine_id", "week_start", "oee"]
    )
    is_holdout = weekly.week_start > weekly.week_start.max() - datetime.timedelta(
        weeks=4
    )
    expected = weekly[
        is_holdout & weekly.machine_id.isin(weekly[~is_holdout].machine_id)
    ]

    backtest = predictions.oee_forecast(spark, plant_dir, namespace).toPandas()
    merged = backtest.merge(expected, how="outer")
    assert np.allclose(merged.actual_oee_pct, merged.oee)
    baseline_mae = (merged.oee - weekly[~is_holdout].oee.mean()).abs().mean()
    assert (merged.oee - merged.forecast_oee_pct).abs().mean(
        skipna=False
    ) < baseline_mae / 2
    assert values(namespace.read("oee_forecast_errors"), "weeks_ahead") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_forecast_favors_recent_weeks_and_handles_sparse_history(spark):
    last_week = datetime.date(2024, 1, 22)
    history = {
        "steady": [70.0, 70.0, None, 70.0],
        "falling": [80.0, 80.0, 60.0, 60.0],
        "rising": [60.0, 60.0, 80.0, 80.0],
        "retired": [50.0],
        "unrated": [None],
    }
    rows = [
        (machine_id, last_week - datetime.timedelta(weeks=3 - week), 17, oee)
        for machine_id, series in history.items()
        for week, oee in enumerate(series)
    ]
    schema = "machine_id STRING, week_start DATE, facts BIGINT, oee_pct DOUBLE"
    forecast_df = forecast.forecast_weeks(
        create_constant_df(spark, schema, rows), last_week, weeks=1
    )
    forecasts = dict(values(forecast_df, "machine_id", "forecast_oee_pct"))
    assert 60 < forecasts.pop("falling") < 70 < forecasts.pop("rising") < 80
    assert forecasts == {"steady": 70.0, "retired": 50.0}


def test_forecast_backtest_does_not_leak_holdout_weeks(spark, plant_dir, namespace):
    star = read_star(spark, plant_dir)
    columns = ("machine_id", "week_start", "forecast_oee_pct")
    backtest_rows = values(forecast.backtest_forecast(star, namespace), *columns)
    holdout_start = min(week for _, week, _ in backtest_rows)
    train_star = star.replacing(
        FACT, star.facts.where(f"date_key < {holdout_start:%Y%m%d}")
    )
    assert set(backtest_rows) <= set(
        values(forecast.forecast_oee(train_star), *columns)
    )


def test_clusters_are_compact_and_assign_machines_to_nearest_centroid(
    spark, any_dir, namespace
):
    machines = predictions.machine_profile_clusters(
        spark, any_dir, namespace
    ).toPandas()
    profiles = machines.filter(like="_pct")
    points = ((profiles - profiles.mean()) / profiles.std(ddof=0)).to_numpy()
    centroids = np.array(
        [points[machines.cluster_no == i].mean(axis=0) for i in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == machines.cluster_no).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() <= (points**2).sum() / 2
    sizes = values(namespace.read("loss_profile_clusters"), "cluster_no", "machines")
    assert dict(sizes) == machines.cluster_no.value_counts().to_dict()


@pytest.mark.parametrize(
    "ids, sizes",
    [("'EQUAL-A', 'EQUAL-B'", [2]), ("'EQUAL-A', 'EQUAL-B', 'MC2'", [1, 2])],
)
def test_few_distinct_profiles_produce_one_cluster_each(spark, awkward_dir, ids, sizes):
    star = with_changed_facts(read_star(spark, awkward_dir), downtime_min="10")
    star = star.replacing(MACHINE, star.machines.where(f"machine_id IN ({ids})"))
    clusters_df = loss_profiles.summarize_clusters(
        loss_profiles.cluster_machine_profiles(star)
    )
    assert [size for (size,) in values(clusters_df, "machines")] == sizes


def test_reason_imputation_is_accurate_on_holdout(spark, plant_dir, namespace):
    predicted = predictions.downtime_reason_imputation(
        spark, plant_dir, namespace
    ).toPandas()
    query = """SELECT record_id, if($known_reason, downtime_reason, NULL) AS known
               FROM production_records WHERE known IS NULL OR record_id % 5 = 0"""
    known_reasons = dict(zip(predicted.record_id, predicted.known_reason))
    assert known_reasons == dict(fetch_sql_rows(query, plant_dir))
    assert set(predicted.predicted_reason) <= {name for _, name, _, _ in REASONS}
    assert predicted.confidence.between(0, 1).all()
    holdout = predicted[predicted.row_kind == "holdout"]
    assert (holdout.predicted_reason == holdout.known_reason).mean() > 0.8
    assert namespace.read("reason_prediction_accuracy").count() == len(REASONS)


def test_reason_imputation_handles_long_remarks_and_all_null_records(
    spark, labels, namespace
):
    # Synthetic remarks.
    power_failure = {"downtime_reason": "Power Failure", "remarks": "Grid down"}
    absence = {"downtime_reason": "Operator Absence", "remarks": "krank gemeldet"}
    unlabelled = [
        {"downtime_reason": None, "remarks": "so " * 4_000 + "GRID DOWN"},
        {"downtime_reason": "power failure", "remarks": "Krank!"},
        dict.fromkeys(set(RECORDS.columns) - {"record_id"}),
    ]
    records_df = make_df(
        spark, RECORDS, records(*[power_failure, absence, {}] * 20, *unlabelled)
    )
    predicted_df = reason_imputation.impute_reasons(records_df, labels[1], namespace)
    holdout_matches = values(
        predicted_df.where("row_kind = 'holdout'"), "predicted_reason = known_reason"
    )
    assert holdout_matches == [(True,)] * 12
    imputed = values(
        predicted_df.where("row_kind = 'unlabelled'"), "record_id", "predicted_reason"
    )
    assert (
        imputed[:2] == [(61, "Power Failure"), (62, "Operator Absence")]
        and imputed[2][1]
    )
    assert values(predicted_df, "count_if(confidence BETWEEN 0 AND 1)") == [(15,)]


def test_flags_high_temperature_hour_and_ignores_sensor_faults(spark, namespace):
    rng = random.Random(5)
    start = datetime.datetime(2024, 1, 1)
    signals = []
    for (machine_id, baseline_temperature), quarter_hour in itertools.product(
        [("COOL", 40), ("WARM", 60)], range(192)
    ):
        is_overheating = machine_id == "COOL" and quarter_hour // 4 == 40
        temperature = baseline_temperature + rng.uniform(-1, 1) + 20 * is_overheating
        # Inject sensor faults, which must not be flagged as machine problems.
        temperature = {9: -999.0, 170: float("nan")}.get(quarter_hour, temperature)
        signals.append(
            {
                "signal_id": len(signals),
                "machine_id": machine_id,
                "event_time": start + datetime.timedelta(minutes=15 * quarter_hour),
                "run_state": "RUNNING",
                "good_units": rng.choice([11, 12]),
                "sensors": {
                    "temperature_c": temperature,
                    "vibration_mm_s": rng.uniform(2.9, 3.1),
                },
            }
        )
    scored_df = sensor_anomalies.detect_signal_anomalies(
        make_df(spark, SIGNALS, signals), make_df(spark, MACHINE, []), namespace
    )
    assert scored_df.count() == 96
    columns = ("machine_id", "hour_start", "main_departure", "period")
    assert values(scored_df.where("is_warning"), *columns) == [
        ("COOL", start + datetime.timedelta(hours=40), "temperature_c", "held_out")
    ]


def test_warns_on_mild_wear_before_breakdown_but_not_on_single_spike(spark, namespace):
    start = datetime.datetime(2024, 3, 29, 8)
    signals = []
    for quarter_hour in range(4 * 50):
        is_worn = quarter_hour // 4 in (40, 41)
        is_stopped = quarter_hour // 4 == 42
        # Inject a single vibration sensor glitch.
        vibration = 18.0 if quarter_hour == 150 else 3.0 + 0.25 * is_worn
        signals.append(
            {
                "signal_id": quarter_hour,
                "machine_id": "M1",
                "event_time": start + datetime.timedelta(minutes=15 * quarter_hour),
                "run_state": "STOPPED" if is_stopped else "RUNNING",
                "stop_reason": BREAKDOWN if is_stopped else None,
                "sensors": {
                    "temperature_c": 50.0 + is_worn,
                    "vibration_mm_s": vibration,
                },
            }
        )
    dirty_signals = [signals[150], signals[150], {"signal_id": -1}]
    scored_df = sensor_anomalies.detect_signal_anomalies(
        make_df(spark, SIGNALS, signals + dirty_signals),
        make_df(spark, MACHINE, []),
        namespace,
    )
    assert scored_df.where("is_anomaly").isEmpty()
    eval_df = namespace.read("signal_warning_quality").where("period != 'training'")
    assert values(
        eval_df, "period", "is_warning", "hours", "hours_before_breakdown"
    ) == [
        ("held_out", False, 3, 0),
        ("held_out", True, 2, 2),
        ("validation", False, 10, 2),
    ]


def test_single_hour_reports_peak_and_baseline_weight(spark, namespace):
    def make_signal(signal_id, machine_id, temperature):
        return {
            "signal_id": signal_id,
            "machine_id": machine_id,
            "event_time": datetime.datetime(2024, 1, 1, 8, signal_id),
            "run_state": "RUNNING",
            "sensors": {"temperature_c": temperature},
        }

    signals = [
        make_signal(1, "M1", 50.0),
        make_signal(2, "M1", 140.0),
        make_signal(3, "BARE", None),
    ]
    machines_df = make_df(
        spark, MACHINE, [{"machine_id": "M1", "machine_type": "Lathe"}]
    )
    scored_df = sensor_anomalies.detect_signal_anomalies(
        make_df(spark, SIGNALS, signals), machines_df, namespace
    )
    columns = (
        "peak_temperature_c",
        "temperature_c_own_weight",
        "is_anomaly",
        "is_warning",
    )
    assert values(scored_df, "machine_id", *columns) == [
        ("BARE", None, None, None, None),
        ("M1", 140.0, 0.3333, False, False),
    ]


def test_signal_deduplication_and_hourly_aggregation_share_one_shuffle(spark):
    # This timestamp falls in the DST gap of the session time zone.
    hour = datetime.datetime(2024, 3, 31, 2)
    signals = [
        {
            "signal_id": minute,
            "machine_id": "M1",
            "event_time": hour.replace(minute=minute),
            "run_state": "RUNNING",
            "good_units": 10,
            "sensors": {"temperature_c": temperature},
        }
        for minute, temperature in enumerate([70.0, 40.0, None, 60.0, 50.0, 50.0, 80.0])
    ]
    signals_df = make_df(spark, SIGNALS, signals + [signals[0], signals[2]] * 3)
    hourly_df = sensor_anomalies.aggregate_running_hours(
        signals_df, make_df(spark, MACHINE, [])
    )
    assert values(hourly_df) == [
        ("M1", hour, 7, 70.0, 50.0, 80.0, None, None, "(unknown)")
    ]
    assert len(measure_shuffle_rows(hourly_df)) == 1


def test_holdout_warnings_are_rare_and_have_double_the_breakdown_rate(spark, namespace):
    predictions.signal_anomaly_model(spark, get_fixture_dir("sf0.1"), namespace)
    holdout_df = namespace.read("signal_warning_quality").where("period = 'held_out'")
    unflagged, flagged = holdout_df.dropna().orderBy("is_warning").collect()
    assert 0.03 < flagged.hours / (flagged.hours + unflagged.hours) < 0.08
    assert flagged.breakdown_pct > 2 * unflagged.breakdown_pct

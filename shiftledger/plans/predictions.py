"""Jobs for model training, holdout evaluation and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.models import (
    breakdown_life,
    breakdown_risk,
    factor_effects,
    forecast,
    loss_profiles,
    reason_imputation,
    sensor_anomalies,
)
from shiftledger.schema import MACHINE, REASON, RECORDS, SIGNAL_HISTORY, SIGNALS
from shiftledger.sources.namespace import Namespace
from shiftledger.sources.tables import read_star, read_table, table_path
from shiftledger.storage import path_exists


def oee_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of machine, shift, weekday and month on OEE.

    Raw means penalize a machine that mostly runs at night. Adjusted means control for the other
    factors.
    """
    return factor_effects.estimate_oee_factor_effects(read_star(spark, data_dir))


def breakdown_life_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lifetime distribution to the run hours between breakdowns, per machine type.

    The scale is the characteristic life; the shape shows whether the failure rate rises with age.
    """
    return breakdown_life.fit_breakdown_lifetimes(read_star(spark, data_dir))


def breakdown_risk_model(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Model each machine's daily breakdown probability and backtest on the last 60 days.

    Helps prioritize maintenance by risk. To avoid leakage, each score uses only earlier days.
    """
    namespace = target or Namespace.scratch(spark)
    return breakdown_risk.backtest_risk_model(read_star(spark, data_dir), namespace)


def oee_forecast(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Backtest each machine's weekly OEE forecast on the latest four weeks.

    Those weeks are held out from training, so the errors estimate the accuracy of ``oee_outlook``.
    """
    namespace = target or Namespace.scratch(spark)
    return forecast.backtest_forecast(read_star(spark, data_dir), namespace)


def oee_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each machine's OEE for the four weeks after the latest facts."""
    return forecast.forecast_oee(read_star(spark, data_dir))


def machine_profile_clusters(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Cluster the machines by loss profile, and publish each cluster's size and mean.

    Machines with similar loss profiles can share an improvement plan.
    """
    assignments = loss_profiles.cluster_machine_profiles(read_star(spark, data_dir))
    namespace = target or Namespace.scratch(spark)
    namespace.publish(
        "loss_profile_clusters", loss_profiles.summarize_clusters(assignments)
    )
    return assignments


def downtime_reason_imputation(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Impute the downtime reason for records where it is missing or unknown.

    These records cannot be loaded. Imputed values go to a separate table for manual approval.
    """
    records = read_table(spark, data_dir, RECORDS)
    reasons = read_table(spark, data_dir, REASON)
    return reason_imputation.impute_reasons(
        records, reasons, target or Namespace.scratch(spark)
    )


def signal_anomaly_model(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Fit a sensor baseline per machine and score every running hour for anomalies.

    Deviations from a machine's baseline temperature, vibration or speed can precede a breakdown.
    The signal history table is also used if it exists in ``data_dir``.
    """
    signals = read_table(spark, data_dir, SIGNALS)
    machines = read_table(spark, data_dir, MACHINE)
    namespace = target or Namespace.scratch(spark)
    has_history = path_exists(spark, table_path(data_dir, SIGNAL_HISTORY))
    history = read_table(spark, data_dir, SIGNAL_HISTORY) if has_history else None
    return sensor_anomalies.detect_signal_anomalies(
        signals, machines, namespace, history
    )

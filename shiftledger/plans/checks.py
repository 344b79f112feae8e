"""Data quality jobs that profile, check and audit the source feeds, and validate the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.quality import (
    audits,
    export_profile,
    gates,
    identity,
    profiling,
    validation,
)
from shiftledger.schema import EXPORTS, RECORDS
from shiftledger.sources.namespace import Namespace
from shiftledger.sources.tables import read_label_dimensions, read_star, read_table

log = logging.getLogger(__name__)


def profile_report(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Publish the full data profile of the source records.

    Surfaces data quality issues before downstream processing. Covers nulls, duplicate keys,
    out-of-range values, the date range and distinct labels.
    """
    report = profiling.profile_report(_read_source_columns(spark, data_dir))
    return (target or Namespace.scratch(spark)).publish("profile_report", report)


def csv_column_profile(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Publish a profile of every column in the CSV exports, per delivery and overall.

    Identifies which plant area stopped populating a column, including columns the load drops.
    """
    profile = export_profile.profile_columns(read_table(spark, data_dir, EXPORTS))
    profile = (target or Namespace.scratch(spark)).publish(
        "csv_column_profile", profile
    )
    is_overall = F.col("delivery") == export_profile.ALL_DELIVERIES
    row_count, column_count, null_count = profile.agg(
        F.round(F.sum(F.when(~is_overall, F.col("records") / F.col("header_columns")))),
        F.count_if(is_overall),
        F.sum(F.when(is_overall, F.col("null_values"))),
    ).first()
    log.info(
        "read %d rows of %d columns, with %d nulls",
        row_count or 0,
        column_count,
        null_count or 0,
    )
    return profile


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and their source columns."""
    return profiling.profile_shape(_read_source_columns(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each source column of the records."""
    return profiling.profile_nulls(_read_source_columns(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate records on the (date, machine, shift) key."""
    return profiling.profile_duplicates(read_table(spark, data_dir, RECORDS))


def profile_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest valid production dates."""
    return profiling.profile_date_range(read_table(spark, data_dir, RECORDS))


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of machines, shifts and reasons."""
    return profiling.profile_cardinality(read_table(spark, data_dir, RECORDS))


def profile_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records with out-of-range measures."""
    return profiling.profile_ranges(read_table(spark, data_dir, RECORDS))


def profile_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records with the no-downtime sentinel value."""
    return profiling.profile_sentinel(read_table(spark, data_dir, RECORDS))


def profile_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct shift and reason values in first-seen order, with their frequency.

    Both should be small fixed sets, so any extra row is a spelling variant to investigate.
    """
    return profiling.profile_distinct_values(read_table(spark, data_dir, RECORDS))


def fk_null_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records with an unresolved date, machine, shift or reason foreign key.

    A single such record aborts a strict load. Returns one row per foreign key, including the first
    failing record.
    """
    return gates.check_foreign_key_nulls(
        read_table(spark, data_dir, RECORDS), *read_label_dimensions(spark, data_dir)
    )


def column_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the records against the warehouse's not-null and length constraints.

    Returns one row per core field, to identify the offending column before a write fails on it.
    """
    return gates.check_column_contract(read_table(spark, data_dir, RECORDS))


def measure_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each record's minutes and unit counts are arithmetically consistent.

    An inconsistent record loads without error but distorts every ratio.
    """
    return gates.check_measure_identities(read_table(spark, data_dir, RECORDS))


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each star table's row count with the count expected for a complete schedule."""
    star = read_star(spark, data_dir)
    return validation.check_row_counts(star, validation.scheduled_row_counts(star))


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned fact rows for each dimension."""
    return validation.check_orphans(read_star(spark, data_dir))


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the primary keys, natural keys and fact grain for duplicates.

    The stored tables do not enforce uniqueness, and a duplicate key silently inflates sums.
    """
    return validation.check_primary_keys(read_star(spark, data_dir))


def post_load_validation(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Publish the star schema's row count and orphan checks, with an overall status.

    Expected counts assume a complete schedule. All checks are reported even if one fails.
    """
    star = read_star(spark, data_dir)
    report = validation.with_summary_row(
        validation.run_load_checks(star, validation.scheduled_row_counts(star))
    )
    return (target or Namespace.scratch(spark)).publish("post_load_validation", report)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all star schema checks, including key and column constraints, with an overall status."""
    star = read_star(spark, data_dir)
    return validation.validation_report(star, validation.scheduled_row_counts(star))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivered file for missing columns, ragged rows, duplicates and redelivery.

    Findings can be reported to the plant area that sent the file before a load rejects it.
    """
    return audits.export_file_audit(read_table(spark, data_dir, EXPORTS))


def stated_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terminals whose stated labels and ratios do not match their raw values.

    Reports ignore the stated values, but operators see them, so these terminals need reconfiguring.
    """
    return audits.audit_stated_values(read_table(spark, data_dir, RECORDS))


def unresolved_label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each unresolved shift or reason label that blocks the load.

    Record and machine counts distinguish a one-off typo from a misconfigured terminal.
    """
    records = read_table(spark, data_dir, RECORDS)
    return audits.suggest_label_corrections(
        records, *read_label_dimensions(spark, data_dir)
    )


def source_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving records that are missing from the fact table or differ from it.

    Shows how much reported figures would change before the corrections are merged.
    """
    records = read_table(spark, data_dir, RECORDS)
    return audits.reconcile_with_warehouse(records, read_star(spark, data_dir))


def machine_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machine ids that are transitively linked by shared names.

    Assigning a new id to a machine splits its history. The groups are candidate matches for manual
    review; nothing is merged.
    """
    return identity.group_machine_identities(read_table(spark, data_dir, RECORDS))


def _read_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records without the two ingestion metadata columns."""
    return read_table(spark, data_dir, RECORDS).drop("record_id", "received_at")

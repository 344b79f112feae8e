"""Full reloads of the warehouse, with three policies for records that cannot be loaded.

``reload_strict`` aborts, ``reload_with_quarantine`` quarantines the records and ``reload_from_csv``
rejects their files. Each overwrites and validates all five tables, so it is idempotent and safe to
retry after a failure.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import null_to_zero
from shiftledger.keys import (
    KEY_SOURCES,
    LOADED,
    fk_lookup,
    is_loadable,
    split_loadable,
    with_load_outcome,
)
from shiftledger.operators.concurrency import run_concurrently
from shiftledger.operators.frames import few_rows, union
from shiftledger.operators.joins import lookup_join
from shiftledger.operators.ordering import with_running_totals
from shiftledger.operators.staging import materialize, scratch_scope
from shiftledger.quality.export_profile import profile_staged
from shiftledger.quality.profiling import WHOLE_TABLE
from shiftledger.schema import CORE_FIELDS, FACT_KEYS, Table
from shiftledger.sources.exports import read_exports
from shiftledger.sources.namespace import Namespace
from shiftledger.warehouse.build import (
    build_star,
    derive_dimensions,
    with_fact_key,
    with_facts,
)
from shiftledger.warehouse.store import QUARANTINED_RECORDS, Warehouse

log = logging.getLogger(__name__)


class LoadAborted(RuntimeError):
    """Raised when input records cannot be loaded, before any star schema table is modified."""

    def __init__(self, blocking_records: int, unresolved: dict[str, int]):
        super().__init__(
            f"{blocking_records} records cannot be loaded; unresolved: {unresolved}"
        )
        self.blocking_records = blocking_records
        self.unresolved = unresolved


@scratch_scope()
def reload_strict(
    warehouse: Warehouse,
    records: DataFrame,
    shifts: DataFrame,
    reasons: DataFrame,
    before_write: Callable[[Table], None] | None = None,
) -> DataFrame:
    """Load every record, or raise ``LoadAborted`` before any write. Returns the load log."""
    total_count = _require_loadable(records, shifts, reasons)
    star = build_star(records, shifts, reasons, gate=False)
    return warehouse.load_star(star, total_count, before_write)


def reload_with_quarantine(
    warehouse: Warehouse, records: DataFrame, shifts: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Load valid records and quarantine the rest. Returns each record's outcome and keys."""
    namespace = warehouse.namespace
    loadable_df, rejected_df = split_loadable(records, shifts, reasons)

    def quarantine_rejected_records() -> int:
        namespace.declare(QUARANTINED_RECORDS)
        namespace.truncate_reload(QUARANTINED_RECORDS, rejected_df)
        return namespace.read(QUARANTINED_RECORDS.name).count()

    numbered_df, quarantined_count, total_count = run_concurrently(
        warehouse.spark,
        # Materialize the loadable records to avoid revalidating them for each table.
        lambda: materialize(
            with_fact_key(loadable_df.select("record_id", *CORE_FIELDS))
        ),
        quarantine_rejected_records,
        records.count,
    )
    star = with_facts(derive_dimensions(numbered_df, shifts, reasons), numbered_df)
    # Reconcile the fact row count with the input to verify that no record was lost or duplicated.
    warehouse.load_star(star, expected_facts=total_count - quarantined_count)

    stored_star = warehouse.star()
    keyed_df = fk_lookup(
        numbered_df, stored_star.machines, stored_star.shifts, stored_star.reasons
    )
    loaded_df = keyed_df.select(
        "record_id", F.lit(LOADED).alias("outcome"), "fact_sk", *FACT_KEYS
    )
    return union(
        [
            loaded_df,
            namespace.read(QUARANTINED_RECORDS.name).select("record_id", "outcome"),
        ]
    )


def stage_exports(namespace: Namespace, location: str) -> DataFrame:
    """Parse the CSV exports at ``location`` once and write them to ``staged_records``."""
    staged_df = namespace.publish(
        "staged_records", read_exports(namespace.spark, location)
    )
    shape = staged_df.agg(F.count("*"), null_to_zero(F.max("header_columns"))).first()
    log.info("read %d rows of up to %d columns from %s", *shape, location)
    return staged_df


@scratch_scope()
def reload_from_csv(
    warehouse: Warehouse,
    location: str,
    shifts: DataFrame,
    reasons: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Extract, profile, transform, load and validate CSV exports. Returns the load log.

    A file with any unloadable record is rejected entirely, since its sender will correct and
    redeliver it. The table ``file_verdicts`` lists these files and their rejection reasons. With
    ``strict``, any such file raises ``LoadAborted`` instead.
    """
    staged_df = stage_exports(warehouse.namespace, location)

    def validate_and_load() -> DataFrame:
        file_results_df = warehouse.namespace.publish(
            "file_verdicts", _validate_files(staged_df, shifts, reasons)
        )
        is_accepted = F.col("accepted")
        rejected_file_count, accepted_record_count = file_results_df.select(
            F.count_if(~is_accepted),
            null_to_zero(F.sum(F.when(is_accepted, F.col("records")))),
        ).first()
        log.info(
            "%d files are rejected; the table file_verdicts says why",
            rejected_file_count,
        )
        if strict and rejected_file_count:
            _require_loadable(staged_df, shifts, reasons)
        numbered_df = _assign_fact_keys_by_file(
            staged_df, file_results_df.filter(is_accepted)
        )
        star = with_facts(
            derive_dimensions(numbered_df, shifts, reasons, "fact_sk"), numbered_df
        )
        return warehouse.load_star(star, accepted_record_count)

    load_log_df, _ = run_concurrently(
        warehouse.spark,
        validate_and_load,
        lambda: _try_publish_profile(warehouse.namespace, staged_df),
    )
    return load_log_df


def _validate_files(
    staged_df: DataFrame, shifts: DataFrame, reasons: DataFrame
) -> DataFrame:
    rejection_reason = F.when(~is_loadable(), F.col("outcome"))
    return (
        with_load_outcome(staged_df, shifts, reasons)
        .groupBy("file_id", "file_name")
        .agg(
            F.count("*").alias("records"),
            F.count(rejection_reason).alias("unloadable_records"),
            F.sort_array(F.collect_set(rejection_reason)).alias("causes"),
            (F.count(rejection_reason) == 0).alias("accepted"),
        )
    )


def _assign_fact_keys_by_file(staged_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the records from the given files with a sequential ``fact_sk``.

    Rows are already numbered within each file, so only the files need to be sorted.
    """
    running_totals_df = with_running_totals(
        files_df.select("file_id", "records"), ["file_id"], end=F.col("records")
    )
    offsets_df = running_totals_df.select(
        "file_id", (F.col("end") - F.col("records")).alias("earlier_facts")
    )
    joined_df = lookup_join(staged_df, offsets_df, ["file_id"], "inner")
    return joined_df.withColumn("fact_sk", F.col("earlier_facts") + F.col("row_no"))


def _require_loadable(records: DataFrame, shifts: DataFrame, reasons: DataFrame) -> int:
    """Validate and count the records in one pass; raise ``LoadAborted`` if any are unloadable."""
    null_count_exprs = (
        F.count_if(F.isnull(resolved_col)) for _, resolved_col in KEY_SOURCES.values()
    )
    outcomes_df = with_load_outcome(records, shifts, reasons)
    total_count, unloadable_count, *null_counts = outcomes_df.select(
        F.count("*"), F.count_if(~is_loadable()), *null_count_exprs
    ).first()
    unresolved_by_key = dict(zip(KEY_SOURCES, null_counts))
    log.info("unresolved records among %d: %s", total_count, unresolved_by_key)
    if unloadable_count:
        raise LoadAborted(unloadable_count, unresolved_by_key)
    return total_count


def _try_publish_profile(namespace: Namespace, staged_df: DataFrame) -> None:
    try:
        report_df = namespace.publish("profile_report", profile_staged(staged_df))
        totals_df = report_df.filter(F.col("column_name") == WHOLE_TABLE).select(
            "check_name", "n"
        )
        log.info("the exports hold %s", dict(few_rows(totals_df)))
    except (PySparkException, Py4JError):
        log.exception("the profile could not be written; the load goes on without it")

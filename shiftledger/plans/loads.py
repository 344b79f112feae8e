"""Jobs that build, load and incrementally update the star schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger import keys
from shiftledger.functions.records import within_length_limits
from shiftledger.operators.concurrency import run_concurrently
from shiftledger.operators.frames import create_constant_df, few_rows
from shiftledger.operators.joins import lookup_join
from shiftledger.operators.staging import materialize
from shiftledger.quality.validation import count_table_rows
from shiftledger.schema import (
    CORE_FIELDS,
    DATE,
    EXPORTS,
    FACT,
    FACT_KEYS,
    MACHINE,
    RECORDS,
    Table,
)
from shiftledger.sources.namespace import Namespace
from shiftledger.sources.tables import (
    read_label_dimensions,
    read_star,
    read_table,
    table_path,
)
from shiftledger.star import (
    MONTH,
    WIDE_TABLE,
    Star,
    register_views,
    star_join,
    denormalize_facts,
)
from shiftledger.warehouse import (
    build,
    dimensions,
    history,
    merge,
    reload,
    repair,
    summary,
)
from shiftledger.warehouse.store import LoadFailed, Warehouse

log = logging.getLogger(__name__)

_ATTEMPTS_SCHEMA = """
    attempt INT, table_name STRING, status STRING, blocking_records BIGINT, row_count BIGINT"""


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a warehouse, rerun its setup, and list its columns and row counts.

    Setup runs before every load, so it must be idempotent on populated tables. Returns one row per
    column, with its length limit and key constraints.
    """
    namespace = Namespace.scratch(spark)
    source = read_star(spark, data_dir)
    filtered_star = Star(
        lambda table: source[table].filter(within_length_limits(table.text_limits))
    )
    Warehouse(namespace).copy_from(filtered_star)
    return Warehouse(namespace).describe()


def csv_extract(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Stage the delivered CSV exports as typed shift records with per-file row numbers.

    Column order and null markers vary by terminal. Downstream steps read the staged table, so the
    CSV is parsed only once. Invalid records are retained.
    """
    staged = reload.stage_exports(
        target or Namespace.scratch(spark), table_path(data_dir, EXPORTS)
    )
    return staged.select("file_id", "row_no", *CORE_FIELDS)


def csv_to_star_reload(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Reload the warehouse from the CSV exports, rejecting invalid files, and return the facts.

    Runs the end-to-end load from files to validated tables. Facts are numbered by file and line,
    and each includes the machine id and rated output from the stored dimension.
    """
    warehouse = Warehouse(target or Namespace.scratch(spark))
    reload.reload_from_csv(
        warehouse,
        table_path(data_dir, EXPORTS),
        *read_label_dimensions(spark, data_dir),
    )
    facts = star_join(warehouse.star(), [MACHINE])
    return facts.select(*FACT.columns, "machine_id", "theoretical_max_output")


def star_reload_quarantine(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Reload the warehouse from the records, and report whether each was loaded or quarantined.

    A few invalid records should not block reporting. Returns one row per record, with either its
    keys or its first quarantine reason.
    """
    warehouse = Warehouse(target or Namespace.scratch(spark))
    records = read_table(spark, data_dir, RECORDS)
    return reload.reload_with_quarantine(
        warehouse, records, *read_label_dimensions(spark, data_dir)
    )


def star_reload_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a fail-fast reload on a warehouse copy with all records, then only loadable ones.

    Demonstrates that one invalid record aborts the load and leaves every table unchanged. Returns
    each table's row count after each of the two attempts.
    """
    warehouse, loadable = _prepare_dry_run(spark, data_dir)
    records = read_table(spark, data_dir, RECORDS)
    label_dims = read_label_dimensions(spark, data_dir)
    report_rows = []
    for attempt, source in enumerate([records, loadable], start=1):
        try:
            load_log = reload.reload_strict(warehouse, source, *label_dims)
            counts = load_log.select("table_name", "rows_loaded")
            status, blocking_count = "loaded", 0
        except reload.LoadAborted as exc:
            log.warning("attempt %d was aborted: %s", attempt, exc)
            counts = count_table_rows(warehouse.star())
            status, blocking_count = "aborted", exc.blocking_records
        report_rows += [
            (attempt, table, status, blocking_count, row_count)
            for table, row_count in few_rows(counts)
        ]
    return create_constant_df(spark, _ATTEMPTS_SCHEMA, report_rows)


def star_reload_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a reload failure before the fact write, retry, and return per-machine totals.

    At the point of failure, the re-keyed machine dimension is written but not yet published. The
    totals are joined to the stored dimensions to expose any fact with an incorrect foreign key.
    """

    def fail_before_fact_write(table: Table) -> None:
        if table is FACT:
            raise InterruptedError("stopped on purpose to rehearse a restart")

    warehouse, loadable = _prepare_dry_run(spark, data_dir)
    label_dims = read_label_dimensions(spark, data_dir)
    try:
        reload.reload_strict(
            warehouse, loadable, *label_dims, before_write=fail_before_fact_write
        )
    except LoadFailed as exc:
        log.warning("the run failed and is started again: %s", exc)
        reload.reload_strict(warehouse, loadable, *label_dims)
    stored_star = warehouse.star()
    facts_with_dates = star_join(stored_star, [DATE])
    machine_totals = facts_with_dates.groupBy("machine_sk").agg(
        F.count("*").alias("facts"),
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.sum("planned_time_min").alias("planned_time_min"),
        F.sum("good_units").alias("good_units"),
    )
    return machine_totals.join(stored_star.machines, "machine_sk").select(
        "machine_id", "machine_sk", "machine_name", *machine_totals.columns[1:]
    )


def fact_upsert(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Upsert the records into a warehouse copy, and return every fact with its merge action.

    Applies corrections and new shifts without a full reload, keeping existing keys stable.
    """
    warehouse = _copy_warehouse(spark, data_dir, target)
    merged = merge.merge_facts(warehouse, read_table(spark, data_dir, RECORDS))
    machine_lookup = warehouse.star().machines.select("machine_sk", "machine_id")
    output_columns = (
        "machine_id" if column == "machine_sk" else column for column in merged.columns
    )
    return lookup_join(merged, machine_lookup, ["machine_sk"]).select(*output_columns)


def fact_repair(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Repair key violations in a warehouse copy, and return each fact with its outcome.

    Orphans drop out of reports and duplicates inflate them. Both are moved to a quarantine table
    with a reason. The original source files are not required.
    """
    return repair.repair_facts(_copy_warehouse(spark, data_dir, target))


def dim_machine_upsert(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Upsert machines from the records into a copy of the machine dimension.

    Names and ratings are updated. Surrogate keys are preserved, so existing facts still reference
    the correct machine.
    """
    warehouse = Warehouse(target or Namespace.scratch(spark))
    warehouse.copy_from(read_star(spark, data_dir), [MACHINE])
    return merge.merge_machines(warehouse, read_table(spark, data_dir, RECORDS))


def machine_attribute_history(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each machine's name, type and rating.

    The dimension holds one row per machine, so point-in-time lookups need this table.
    """
    versions = history.build_machine_attribute_history(
        read_table(spark, data_dir, RECORDS)
    )
    return (target or Namespace.scratch(spark)).publish(
        "machine_attribute_history", versions
    )


def monthly_summary_refresh(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Write the machine-by-month summary of the facts and refresh it from the records.

    Monthly reports can read this small aggregate instead of the fact table. Each row indicates
    whether late corrections restated it.
    """
    namespace = target or Namespace.scratch(spark)
    star = read_star(spark, data_dir)
    summary.write_summary(namespace, star)
    return summary.refresh_summary(
        namespace, star, read_table(spark, data_dir, RECORDS)
    )


def star_join_export(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Publish denormalized facts as ``oee_wide`` and register SQL views for it and the star schema.

    The table is partitioned by month; filter on ``month_key`` for partition pruning.
    """
    star = read_star(spark, data_dir)
    wide_facts = (target or Namespace.scratch(spark)).publish(
        WIDE_TABLE, denormalize_facts(star), MONTH.name
    )
    register_views(star, wide_facts)
    return wide_facts.drop(MONTH.name)


def dedup_keep_first(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Publish the first record per date, machine and shift, and log the dropped duplicate count.

    Deduplication prevents resent records from being double-counted. Keys are compared as raw text.
    """
    records = read_table(spark, data_dir, RECORDS).select("record_id", *CORE_FIELDS)
    namespace = target or Namespace.scratch(spark)
    deduplicated = namespace.publish(
        "first_records", build.deduplicate_records(records)
    )
    (duplicate_count,) = deduplicated.select(F.sum(F.col("copies") - 1)).first()
    log.info("dropped %d surplus records", duplicate_count or 0)
    return deduplicated


def dim_machine_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the machine dimension from the records.

    Attributes come from each machine's first record, and surrogate keys are assigned in id order.
    """
    return dimensions.dim_machine(read_table(spark, data_dir, RECORDS))


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the records' production dates.

    Only observed dates are included. Month and weekday labels supplied by terminals are ignored.
    """
    return dimensions.build_dim_date(read_table(spark, data_dir, RECORDS))


def fk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's date, machine, shift and reason keys against the stored dimensions."""
    records = read_table(spark, data_dir, RECORDS)
    machines = read_table(spark, data_dir, MACHINE)
    resolved = keys.fk_lookup(
        records, machines, *read_label_dimensions(spark, data_dir)
    )
    return resolved.select("record_id", *FACT_KEYS)


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the fact table built from all records, with nulls for unresolved foreign keys."""
    records = read_table(spark, data_dir, RECORDS)
    return build.build_star(
        records, *read_label_dimensions(spark, data_dir), gate=False
    ).facts


def load_star(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Load the star schema from the loadable records, dimensions first, and report row counts."""
    loadable = _stage_loadable_records(spark, data_dir)
    star = build.build_star(
        loadable, *read_label_dimensions(spark, data_dir), gate=False
    )
    load_log = Warehouse(target or Namespace.scratch(spark)).load_star(star)
    return load_log.select("load_order", "table_name", "rows_loaded")


def _stage_loadable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the records that pass strict load validation."""
    records = read_table(spark, data_dir, RECORDS).select("record_id", *CORE_FIELDS)
    loadable, _ = keys.split_loadable(records, *read_label_dimensions(spark, data_dir))
    return materialize(loadable)


def _prepare_dry_run(spark: SparkSession, data_dir: str) -> tuple[Warehouse, DataFrame]:
    """Return a scratch warehouse copy where a load can safely fail, and the loadable records."""
    warehouse, loadable = run_concurrently(
        spark,
        lambda: _copy_warehouse(spark, data_dir),
        lambda: _stage_loadable_records(spark, data_dir),
    )
    return warehouse, loadable


def _copy_warehouse(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> Warehouse:
    warehouse = Warehouse(target or Namespace.scratch(spark))
    warehouse.copy_from(read_star(spark, data_dir))
    return warehouse

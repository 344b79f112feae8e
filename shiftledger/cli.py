"""Load, merge, validate and query a warehouse of shift records, or run a ready-made job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators.staging import scratch_scope
from shiftledger.plans.catalog import discover_jobs, writes_tables
from shiftledger.quality.gates import CheckFailed, require_passed
from shiftledger.quality.validation import scheduled_row_counts, validation_report
from shiftledger.schema import RECORDS
from shiftledger.session import build_session
from shiftledger.sources.namespace import Namespace
from shiftledger.star import register_views, denormalize_facts
from shiftledger.warehouse import merge, reload, repair
from shiftledger.warehouse.dimensions import dim_downtime_reason, dim_shift
from shiftledger.warehouse.store import LoadFailed, Warehouse

log = logging.getLogger("shiftledger")

_MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The status is 1 if its input, a load or a check failed."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command is _run:
        if options.location and not options.namespace:
            parser.error("--location needs --namespace")
        if options.namespace and not writes_tables(discover_jobs()[options.job]):
            parser.error(
                f"{options.job} keeps no tables; use --output to store its result"
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with scratch_scope():
            options.command(options)
    except (AnalysisException, CheckFailed, LoadFailed, reload.LoadAborted) as failure:
        log.error("%s", failure, exc_info=failure.__cause__)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shiftledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, needs_namespace: bool = True) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        if command is not _list:
            subparser.add_argument(
                "--namespace", required=needs_namespace, help="catalog database"
            )
            subparser.add_argument(
                "--location", help="folder of a new namespace's tables"
            )
        return subparser

    add(_list)
    add(_setup)
    loader = add(_load)
    source = loader.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help="CSV files, or a .parquet table of deliveries")
    source.add_argument("--records", help="Parquet table of shift records")
    loader.add_argument(
        "--set-aside",
        action="store_true",
        help="reject faulty files or quarantine faulty records, instead of stopping",
    )
    add(_merge).add_argument(
        "--records", required=True, help="Parquet table of shift records"
    )
    add(_repair)
    add(_validate).add_argument(
        "--complete",
        action="store_true",
        help="also expect a fact for every scheduled shift",
    )
    query = add(_sql)
    query.add_argument("statement", help="Spark SQL over the five tables and oee_wide")
    runner = add(_run, needs_namespace=False)
    runner.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="a name from the list command",
    )
    runner.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    for with_result in (query, runner):
        with_result.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
    return parser


def _list(options: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:34}{job.__doc__.splitlines()[0]}")


def _setup(options: argparse.Namespace) -> None:
    """Create the star tables where they are absent, and list their columns."""
    _show(_open_warehouse(options).describe().orderBy("table_name", "column_position"))


def _load(options: argparse.Namespace) -> None:
    """Replace the warehouse by the star of CSV exports or of shift records."""
    warehouse = _open_warehouse(options)
    labels = dim_shift(warehouse.spark), dim_downtime_reason(warehouse.spark)
    if options.csv:
        entries = reload.reload_from_csv(
            warehouse, options.csv, *labels, strict=not options.set_aside
        )
        _show(entries.orderBy("load_order"))
        return
    records = _read_records(warehouse.spark, options.records)
    if options.set_aside:
        _show(
            reload.reload_with_quarantine(warehouse, records, *labels)
            .groupBy("outcome")
            .count()
        )
    else:
        _show(reload.reload_strict(warehouse, records, *labels).orderBy("load_order"))


def _merge(options: argparse.Namespace) -> None:
    """Merge new and corrected shift records into the warehouse."""
    warehouse = _open_warehouse(options)
    merged = merge.merge_facts(
        warehouse, _read_records(warehouse.spark, options.records)
    )
    _show(merged.groupBy("change_type").count())


def _repair(options: argparse.Namespace) -> None:
    """Move orphaned and repeated facts to a quarantine table."""
    _show(repair.repair_facts(_open_warehouse(options)).groupBy("outcome").count())


def _validate(options: argparse.Namespace) -> None:
    """Run every check on the warehouse and publish the report."""
    warehouse = _open_warehouse(options)
    star = warehouse.star()
    report = validation_report(
        star, scheduled_row_counts(star) if options.complete else {}
    )
    report = warehouse.namespace.publish("validation_report", report)
    _show(report.orderBy("check_name", "table_name"))
    require_passed(report, f"{options.namespace} is not valid")


def _sql(options: argparse.Namespace) -> None:
    """Answer a SQL query from the warehouse."""
    warehouse = _open_warehouse(options)
    star = warehouse.star()
    register_views(star, denormalize_facts(star))
    _write_or_show(warehouse.spark.sql(options.statement), options.output)


def _run(options: argparse.Namespace) -> None:
    """Run a ready-made job on a data folder."""
    spark = build_session(options.master)
    extras = {}
    if options.namespace:
        extras["target"] = Namespace(spark, options.namespace, options.location)
    _write_or_show(
        discover_jobs()[options.job](spark, options.data, **extras), options.output
    )


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        Namespace(build_session(options.master), options.namespace, options.location)
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORDS.read_schema).parquet(path)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)

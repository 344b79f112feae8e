"""Star schema storage: table definitions, full loads and the load log."""

from __future__ import annotations

import datetime
import functools
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, Row

from shiftledger.operators.concurrency import run_concurrently
from shiftledger.operators.frames import create_constant_df
from shiftledger.operators.staging import scratch_scope
from shiftledger.quality.gates import require_passed
from shiftledger.quality.validation import (
    VIOLATION_COLUMNS,
    Expectations,
    count_constraint_violations,
    run_load_checks,
    count_table_rows,
)
from shiftledger.schema import FACT, RECORDS, STAR_TABLES, Table, get_max_length
from shiftledger.sources.namespace import Namespace, to_storage_layout
from shiftledger.sources.tables import (
    PUBLISHED_STARS,
    STAR_VERSIONS,
    read_star,
    resolve_star_dir,
)
from shiftledger.star import Star
from shiftledger.storage import add_marker, get_latest_marker

log = logging.getLogger(__name__)

# Rejected records, stored unchanged with the rejection reason. A reload with quarantining
# overwrites this table, and merges append to it.
QUARANTINED_RECORDS = Table(
    "quarantined_records", {**RECORDS.columns, "outcome": "STRING"}
)

LOAD_LOG = Table(
    "load_log",
    {
        "load_id": "STRING",
        "ended_at": "TIMESTAMP",
        "load_order": "INT",
        "table_name": "STRING",
        "status": "STRING",
        "rows_loaded": "BIGINT",
    },
)

_COLUMN_METADATA_SCHEMA = """
    table_name STRING, column_name STRING, column_position INT,
    max_length INT, is_primary_key BOOLEAN, refers_to STRING"""


class LoadFailed(RuntimeError):
    """A load failed. Readers still see the previous version, and the load is safe to retry."""


class LoadValidationError(LoadFailed):
    """The loaded data violates a constraint. ``faults`` holds the violation counts per table."""

    def __init__(self, errors: list[str], violations: list[Row]):
        super().__init__("the star was refused: " + "; ".join(errors))
        self.faults = violations


class Warehouse:
    """The five star schema tables in a namespace. Missing tables are created on initialization.

    A full load writes a new version of all five and then publishes it with a single marker file.
    Earlier versions are retained so that reads started before the load can finish.
    """

    def __init__(self, namespace: Namespace):
        self.namespace = namespace
        self.spark = namespace.spark
        create_star_tables(namespace)

    def star(self) -> Star:
        """Read all tables from the currently published version."""
        return read_star(self.spark, self.namespace.location)

    def describe(self) -> DataFrame:
        """Return catalog metadata for each star schema column, with its table's row count."""
        existing_tables = self.namespace.list_tables()
        missing = [
            table.name for table in STAR_TABLES if table.name not in existing_tables
        ]
        if missing:
            raise LookupError(f"{self.namespace.name} lacks {', '.join(missing)}")
        columns = [
            column for table in STAR_TABLES for column in self._declared_columns(table)
        ]
        metadata_df = create_constant_df(self.spark, _COLUMN_METADATA_SCHEMA, columns)
        return metadata_df.join(count_table_rows(self.star()), "table_name")

    @scratch_scope()
    def copy_from(self, star: Star, tables: Iterable[Table] = STAR_TABLES) -> None:
        """Overwrite tables with exact copies from ``star``, preserving keys and invalid rows."""

        def copy_table(table: Table) -> None:
            self.namespace.forget_rewrite(table)
            if table.text_limits:
                # An insert would reject source strings that exceed the column's length limit.
                self.namespace.rewrite(table, star[table])
            else:
                self.namespace.truncate_reload(table, star[table])

        create_star_tables(self.namespace)
        run_concurrently(
            self.spark, *(functools.partial(copy_table, table) for table in tables)
        )

    def load_star(
        self,
        star: Star,
        expected_facts: int | None = None,
        before_write: Callable[[Table], None] | None = None,
    ) -> DataFrame:
        """Atomically replace all five tables and return this load's log entries.

        The machine, shift, reason and date dimensions are written first, then the fact table. The
        output is validated before publishing. Nulls, overlong strings, duplicate primary keys,
        orphaned facts or an unexpected fact count raise ``LoadValidationError``. ``before_write``
        is called with each table before it is written and can abort the load by raising.
        """
        version, staged_star = self.write_version(star, before_write)
        violations = count_constraint_violations(staged_star)
        row_counts = {row.table_name: row.row_count for row in violations}
        errors = [
            f"{row.table_name} has {row[violation_type]} {violation_type}"
            for row in violations
            for violation_type in VIOLATION_COLUMNS
            if row[violation_type]
        ]
        if expected_facts not in (None, row_counts[FACT.name]):
            errors.append(
                f"{FACT.name} has {row_counts[FACT.name]} rows, not {expected_facts}"
            )
        if errors:
            self._log_load(version, ["refused"] * len(STAR_TABLES), {})
            raise LoadValidationError(errors, violations)
        self.publish_version(version)
        return self._log_load(version, ["loaded"] * len(STAR_TABLES), row_counts)

    def write_version(
        self, star: Star, before_write: Callable[[Table], None] | None = None
    ) -> tuple[str, Star]:
        """Write ``star`` as an unpublished version and return the version name and its tables."""
        latest_version = get_latest_marker(
            self.spark, self.namespace.path(PUBLISHED_STARS)
        )
        version = f"{int(latest_version.partition('-')[0] or 0) + 1:08}-{uuid.uuid4().hex[:12]}"
        version_dir = self.namespace.path(f"{STAR_VERSIONS}/{version}")
        for num_written, table in enumerate(STAR_TABLES):
            try:
                if before_write:
                    before_write(table)
                writer = to_storage_layout(table, star[table]).write
                writer.parquet(
                    f"{version_dir}/{table.name}", partitionBy=table.partition_names
                )
            except Exception as error:
                statuses = (
                    ["not_published"] * num_written
                    + ["failed"]
                    + ["skipped"] * len(STAR_TABLES)
                )
                self._log_load(version, statuses, {})
                raise LoadFailed(f"the load stopped at {table.name}") from error
        return version, read_star(self.spark, version_dir)

    def publish_version(self, version: str) -> None:
        """Publish a staged version to all readers, then point the catalog tables at it."""
        add_marker(self.spark, self.namespace.path(PUBLISHED_STARS), version)
        create_star_tables(self.namespace)

    def verify(self, expected: Expectations) -> None:
        """Raise ``CheckFailed`` on unexpected row counts or orphaned facts."""
        require_passed(
            run_load_checks(self.star(), expected),
            f"{self.namespace.name} is not valid",
        )

    def finish_rewrites(self) -> None:
        """Sync the catalog with the published version and complete any interrupted merges."""
        create_star_tables(self.namespace)
        for table in STAR_TABLES:
            self.namespace.finish_rewrite(table)

    def _log_load(
        self, load_id: str, statuses: list[str], row_counts: Mapping[str, int]
    ) -> DataFrame:
        """Append each table's status to the load log and return the new entries."""
        ended_at = datetime.datetime.now(datetime.timezone.utc)
        entries = [
            (
                load_id,
                ended_at,
                position,
                table.name,
                status,
                row_counts.get(table.name),
            )
            for position, (table, status) in enumerate(
                zip(STAR_TABLES, statuses), start=1
            )
        ]
        log.info("load %s: %s", load_id, [entry[3:] for entry in entries])
        self.namespace.declare(LOAD_LOG)
        entries_df = create_constant_df(self.spark, LOAD_LOG.read_schema, entries)
        self.namespace.append(LOAD_LOG, entries_df.coalesce(1))
        return entries_df

    def _declared_columns(self, table: Table) -> list[tuple]:
        """Return column metadata rows, excluding partition columns, which only affect storage."""
        properties = self.namespace.properties(table.name)
        describe_rows = self.spark.sql(
            f"DESCRIBE {self.namespace.qualified(table.name)}"
        ).collect()
        columns = [
            (name, sql_type)
            for name, sql_type, _ in describe_rows
            if name not in table.partition_names and not name.startswith("#")
        ]
        return [
            (
                table.name,
                name,
                position,
                get_max_length(sql_type),
                name == properties.get("primary_key"),
                properties.get(f"foreign_key.{name}"),
            )
            for position, (name, sql_type) in enumerate(columns, start=1)
        ]


def create_star_tables(namespace: Namespace) -> None:
    """Create the five star schema tables if they do not exist. This is idempotent.

    Spark's catalog does not support key constraints, so they are stored as table properties and
    enforced by ``Warehouse.load_star``. The catalog tables always point to the published version.
    """
    star_dir = resolve_star_dir(namespace.spark, namespace.location)

    def register_table(table: Table) -> None:
        constraints = {
            "primary_key": table.primary_key,
            "not_null": ",".join(table.columns),
            **{
                f"foreign_key.{column}": target
                for column, target in table.foreign_keys.items()
            },
        }
        namespace.relocate(table, f"{star_dir}/{table.name}")
        namespace.declare(table, not_null=True, properties=constraints)

    run_concurrently(
        namespace.spark,
        *(functools.partial(register_table, table) for table in STAR_TABLES),
    )

"""Sink tables with exactly-once micro-batch writes.

Each micro-batch writes its own ``batch_id`` partition and reads only earlier ones. When Spark
replays a batch after a restart, the batch sees the same prior state and overwrites its own output.
That state is materialized first, since Spark cannot overwrite any part of a table it is reading.

Committed batches are compacted in tiers, eight partitions at a time, so a table has a few dozen
active batch partitions, plus one for every 4,096 batches processed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.text import string_literal
from shiftledger.operators.frames import union
from shiftledger.operators.joins import broadcast_if_small
from shiftledger.operators.pruning import filter_by_dates
from shiftledger.operators.staging import materialize
from shiftledger.schema import Partition, Table
from shiftledger.sources.namespace import Namespace
from shiftledger.storage import add_marker, get_latest_marker

FIRST_BATCH = 0
COMPACTION_INTERVAL = 8

# Number of batches per partition at each compaction tier.
_COMPACTION_SPANS = [COMPACTION_INTERVAL**power for power in range(5)]
_ADDED, _RETIRED = "added", "retired"
# Rows with a null date are partitioned under this date.
_NULL_DATE_SENTINEL = "0001-01-01"


class AppendTable:
    """An append-only table partitioned by micro-batch, with optional ``subpartitions``.

    Each partition of ``<name>_batches`` holds ``span`` batches starting at ``batch_id``, and the
    view ``name`` exposes the active partitions. Compaction writes a new partition and then repoints
    the view. Superseded partitions are dropped from the catalog, but their files are retained for
    in-flight readers. ``settle`` may drop rows that cancel out during compaction.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        columns: Mapping[str, str],
        *subpartitions: Partition,
        settle: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.name = namespace.qualified(name)
        self._batches = namespace.qualified(f"{name}_batches")
        self._markers = namespace.path(f"_folded/{name}")
        self._layout = Table(name, columns, partitions=subpartitions)
        self._settle = settle
        self._folded = int(get_latest_marker(namespace.spark, self._markers) or 0)
        batch_partitions = Partition("span", "INT", "span"), Partition(
            "batch_id", "BIGINT", "batch_id"
        )
        namespace.declare(
            Table(
                f"{name}_batches",
                columns,
                partitions=(*batch_partitions, *subpartitions),
            )
        )
        namespace.declare_view(name, self._live_rows())
        if self._folded:
            self._drop_folded(namespace.spark)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, overwriting any output from a previous attempt."""
        self._insert(df, 1, batch_id)
        while self._folded + COMPACTION_INTERVAL <= batch_id:
            self._fold_up_to(df.sparkSession, self._folded + COMPACTION_INTERVAL)

    def stored(self, batch_df: DataFrame) -> DataFrame:
        """Read the table through the micro-batch's own session so that its writes are visible."""
        return batch_df.sparkSession.table(self.name)

    def _insert(self, df: DataFrame, span: int, batch_id: int) -> None:
        partition_spec = ", ".join(
            [f"span = {span}, batch_id = {batch_id}", *self._layout.partition_names]
        )
        statement = f"INSERT OVERWRITE {self._batches} PARTITION ({partition_spec}) SELECT * FROM {{rows}}"
        df.sparkSession.sql(statement, rows=df.selectExpr(*self._layout.stored_columns))

    def _fold_up_to(self, spark: SparkSession, end_batch_id: int) -> None:
        span = max(span for span in _COMPACTION_SPANS if end_batch_id % span == 0)
        df = spark.table(self.name).filter(
            F.col("batch_id").between(end_batch_id - span, end_batch_id - 1)
        )
        compacted_df = self._settle(df).hint("rebalance", *self._layout.partition_names)
        self._insert(materialize(compacted_df), span, end_batch_id - span)
        add_marker(spark, self._markers, f"{end_batch_id:012}")
        self._folded = end_batch_id
        spark.sql(f"ALTER VIEW {self.name} AS {self._live_rows()}")
        self._drop_folded(spark)

    def _first_live(self, span: int) -> int:
        """Return the first batch ID at this span not yet compacted into a larger span."""
        return (
            0
            if span == _COMPACTION_SPANS[-1]
            else self._folded - self._folded % (span * COMPACTION_INTERVAL)
        )

    def _live_rows(self) -> str:
        active_predicates = (
            f"span = {span} AND batch_id >= {self._first_live(span)}"
            for span in _COMPACTION_SPANS
        )
        return f"""SELECT * EXCEPT (span) FROM {self._batches}
                   WHERE ({' OR '.join(active_predicates)})
                     AND (span = 1 OR batch_id + span <= {self._folded})"""

    def _drop_folded(self, spark: SparkSession) -> None:
        superseded_partitions = []
        for (path,) in spark.sql(f"SHOW PARTITIONS {self._batches}").collect():
            partition_values = dict(
                segment.split("=") for segment in unquote(path).split("/")
            )
            if int(partition_values["batch_id"]) < self._first_live(
                int(partition_values["span"])
            ):
                spec_parts = (
                    f"{name} = {string_literal(value)}"
                    for name, value in partition_values.items()
                )
                superseded_partitions.append(f"PARTITION ({', '.join(spec_parts)})")
        if superseded_partitions:
            spark.sql(
                f"ALTER TABLE {self._batches} DROP {', '.join(superseded_partitions)}"
            )


class DatePartitionedTable(AppendTable):
    """An append-only table that is queried by date. ``day`` is the expression for a row's date.

    Partitions are weekly, so that a few late rows do not each create their own partition.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        columns: Mapping[str, str],
        day: Column,
        *subpartitions: Partition,
        **options,
    ):
        week_partition = Partition("week", "DATE", "trunc(day, 'week')")
        super().__init__(
            namespace,
            name,
            {**columns, "day": "DATE"},
            *subpartitions,
            week_partition,
            **options,
        )
        self._day = F.coalesce(day, F.lit(_NULL_DATE_SENTINEL).cast("date"))

    def append(self, df: DataFrame, batch_id: int) -> None:
        super().append(df.withColumn("day", self._day), batch_id)

    def earlier_on_days_of(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows from earlier batches for the dates present in ``df``."""
        dates_df = df.select(
            F.trunc(self._day, "week").alias("week"), self._day.alias("day")
        )
        return filter_by_dates(
            self.stored(df).filter(F.col("batch_id") < batch_id), dates_df
        )

    def earlier_from_day(
        self, batch_df: DataFrame, batch_id: int, start_date: Column
    ) -> DataFrame:
        """Return rows from earlier batches dated on or after ``start_date``."""
        is_recent = (F.col("week") >= F.trunc(start_date, "week")) & (
            F.col("day") >= start_date
        )
        return self.stored(batch_df).filter((F.col("batch_id") < batch_id) & is_recent)


class RowDeduplicator:
    """Deduplicates rows by key across micro-batches, however late a redelivery arrives.

    Rows with the same key must be identical.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        columns: Mapping[str, str],
        key: Iterable[str],
        day: Column,
    ):
        self._table = DatePartitionedTable(namespace, name, columns, day)
        self._columns = list(columns)
        self._key = list(key)

    def keep_unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the distinct rows not seen in any earlier micro-batch."""
        deduplicated_df = df.select(*self._columns).distinct()
        if batch_id != FIRST_BATCH:
            incoming_df = materialize(deduplicated_df)
            seen_keys_df = self._table.earlier_on_days_of(incoming_df, batch_id).select(
                *self._key
            )
            duplicate_keys_df = materialize(
                _filter_by_key(seen_keys_df, incoming_df, self._key, "left_semi")
            )
            deduplicated_df = _filter_by_key(
                incoming_df, duplicate_keys_df, self._key, "left_anti"
            )
        self._table.append(deduplicated_df, batch_id)
        return (
            self._table.stored(df)
            .filter(F.col("batch_id") == batch_id)
            .select(*self._columns)
        )


class KeyedTable:
    """A merge-on-read table with one current row per key, exposed as the view ``name``.

    Parquet files are immutable, and a few late rows would force every batch to rewrite whole days.
    Instead, each batch appends added rows and tombstones for retired rows to ``<name>_changes``,
    and the view returns the added rows without a tombstone. Tombstones are few and partitioned
    separately, so reading the view is mostly a plain scan. ``day`` must be derived from the key.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        columns: Mapping[str, str],
        key: Iterable[str],
        day: Column,
    ):
        self.name = namespace.qualified(name)
        self.changes = DatePartitionedTable(
            namespace,
            f"{name}_changes",
            {**columns, "added_in": "BIGINT"},
            day,
            Partition("change", "STRING", "change"),
            settle=lambda df: union(
                self._unmatched(df, change_type) for change_type in (_ADDED, _RETIRED)
            ),
        )
        self._columns = list(columns)
        self._key = list(key)
        self._version = [*key, "added_in"]
        namespace.declare_view(
            name,
            f"""SELECT {', '.join(columns)}
                FROM (SELECT * FROM {self.changes.name} WHERE change = '{_ADDED}')
                LEFT ANTI JOIN (SELECT * FROM {self.changes.name} WHERE change = '{_RETIRED}')
                USING ({', '.join(self._version)})""",
        )

    def current(self, changes_df: DataFrame) -> DataFrame:
        """Return the current rows, including ``added_in``, for a subset of the changelog."""
        return self._unmatched(changes_df, _ADDED).select(*self._columns, "added_in")

    def changed_in(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows that a batch added or retired, with an ``is_added`` flag."""
        changes_df = self.changes.stored(batch_df).filter(F.col("batch_id") == batch_id)
        return changes_df.select(
            *self._columns, (F.col("change") == _ADDED).alias("is_added")
        )

    def revise(
        self, added: DataFrame, batch_id: int, retired: DataFrame | None = None
    ) -> None:
        """Add and retire rows in a single write. ``retired`` must come from ``current``."""
        change_dfs = [
            added.withColumns({"added_in": F.lit(batch_id), "change": F.lit(_ADDED)})
        ]
        if retired is not None:
            change_dfs.append(retired.withColumn("change", F.lit(_RETIRED)))
        self.changes.append(union(change_dfs), batch_id)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        self._replace(df, batch_id, lambda incoming_df, existing_df: incoming_df)

    def merge(
        self, df: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Aggregate incoming rows into the current row for each key.

        ``combine`` reduces rows to one per key. It is reapplied to its own output, so it must be
        associative and commutative.
        """
        self._replace(
            combine(df),
            batch_id,
            lambda incoming_df, existing_df: combine(union([existing_df, incoming_df])),
        )

    def _replace(
        self,
        incoming_df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        if batch_id == FIRST_BATCH:
            self.revise(incoming_df, batch_id)
            return
        incoming_df = materialize(incoming_df)
        candidates_df = self.current(
            self.changes.earlier_on_days_of(incoming_df, batch_id)
        )
        existing_df = materialize(
            _filter_by_key(candidates_df, incoming_df, self._key, "left_semi")
        )
        self.revise(
            merge_fn(incoming_df, existing_df.drop("added_in")),
            batch_id,
            retired=existing_df,
        )

    def _unmatched(self, changes_df: DataFrame, change_type: str) -> DataFrame:
        """Return changes of the given type that are not cancelled by one of the opposite type."""
        matches_type = F.col("change") == change_type
        opposite_df = changes_df.filter(~matches_type)
        return _filter_by_key(
            changes_df.filter(matches_type), opposite_df, self._version, "left_anti"
        )


def _filter_by_key(
    left_df: DataFrame, right_df: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Semi- or anti-join two DataFrames. Both are unique on ``key``, so the join has no skew."""
    return left_df.join(broadcast_if_small(right_df.select(*key)), key, how)

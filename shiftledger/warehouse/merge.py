"""Incremental warehouse upserts that preserve existing surrogate keys.

Each merge depends only on the input records and the stored rows, so an interrupted merge can
safely be rerun.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.records import is_valid_machine
from shiftledger.keys import resolve_labels, split_loadable
from shiftledger.operators.concurrency import run_concurrently
from shiftledger.operators.dedup import latest_per_key
from shiftledger.operators.frames import few_rows, union
from shiftledger.operators.joins import broadcast_if_small, lookup_join
from shiftledger.operators.ordering import number_by_id, number_rows
from shiftledger.operators.pruning import filter_by_dates
from shiftledger.operators.staging import materialize
from shiftledger.quality.gates import require_passed
from shiftledger.quality.validation import check_primary_keys
from shiftledger.schema import (
    BUSINESS_KEY,
    CORE_FIELDS,
    DATE,
    FACT,
    MACHINE,
    MACHINE_ATTRIBUTES,
)
from shiftledger.sources.namespace import Namespace
from shiftledger.star import MONTH, Star, filter_facts_by_date
from shiftledger.warehouse.build import rename_measures
from shiftledger.warehouse.dimensions import (
    build_dim_date,
    dim_machine,
    aggregate_machine_attributes,
)
from shiftledger.warehouse.store import QUARANTINED_RECORDS, Warehouse

log = logging.getLogger(__name__)

_FACT_NON_PK_COLUMNS = [column for column in FACT.columns if column != FACT.primary_key]


def merge_machines(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert each machine's latest attributes (SCD Type 1), assigning surrogate keys to new IDs.

    Returns the merged dimension with each row's ``change_type``.
    """
    warehouse.finish_rewrites()
    machines = warehouse.star().machines
    attributes = F.struct(*MACHINE_ATTRIBUTES)
    existing_df = machines.select(
        "machine_id", "machine_sk", attributes.alias("stored")
    )
    incoming_df = (
        aggregate_machine_attributes(records.filter(is_valid_machine()))
        .groupBy("machine_id")
        .agg(F.max_by(attributes, "last_seen").alias("reported"))
    )
    joined_df = existing_df.join(incoming_df, "machine_id", "full")
    (max_sk,) = _get_max_keys(machines, "machine_sk")
    is_new = F.isnull("stored")
    inserts_df = number_rows(
        joined_df.filter(is_new), ["machine_id"], "machine_sk", start=max_sk + 1
    )
    change_type = (
        F.when(is_new, "inserted")
        .when(F.col("reported") != F.col("stored"), "updated")
        .otherwise("unchanged")
    )
    merged_df = (
        union([joined_df.filter(~is_new), inserts_df])
        .withColumn("current", F.coalesce("reported", "stored"))
        .select(
            "machine_sk", "machine_id", "current.*", change_type.alias("change_type")
        )
    )
    key_checks = check_primary_keys(Star.of({MACHINE: merged_df}), [MACHINE])
    require_passed(key_checks, "repeated machine keys")
    return warehouse.namespace.rewrite(MACHINE, merged_df)


def merge_facts(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert facts by date, machine and shift, rewriting only the affected month partitions.

    The latest loadable record for a key replaces all facts with that key and keeps their lowest
    ``fact_sk``. Records that cannot be loaded are quarantined, and new machines and dates are added
    to their dimensions first. Returns the merged fact table with each row's ``change_type``.
    """
    warehouse.finish_rewrites()
    spark = warehouse.spark
    namespace = warehouse.namespace
    star = warehouse.star()
    loadable_df, rejected_df = split_loadable(records, star.shifts, star.reasons)
    incoming_df = loadable_df.select("record_id", *CORE_FIELDS)
    latest_df, (max_fact_sk, max_machine_sk), _ = run_concurrently(
        spark,
        lambda: materialize(latest_per_key(incoming_df, BUSINESS_KEY, "record_id")),
        # Include keys used only by orphaned facts, so a new machine does not inherit those facts.
        lambda: _get_max_keys(
            union([star.facts, star.machines]), "fact_sk", "machine_sk"
        ),
        lambda: _add_to_quarantine(namespace, rejected_df),
    )
    keyed_df = resolve_labels(latest_df, star.shifts, star.reasons)
    affected_months_df = keyed_df.select(
        F.expr(MONTH.expression).alias(MONTH.name)
    ).distinct()
    existing_df, same_date_facts_df, _, _ = run_concurrently(
        spark,
        lambda: filter_by_dates(star.facts_with_month, affected_months_df).drop(
            MONTH.name
        ),
        lambda: filter_facts_by_date(star, keyed_df),
        lambda: _insert_new_machines(warehouse, latest_df, max_machine_sk),
        lambda: _insert_new_dates(warehouse, latest_df),
    )

    upserts_df = _build_fact_upserts(
        keyed_df, warehouse.star().machines, same_date_facts_df, max_fact_sk
    )
    updated_keys_df = upserts_df.filter(F.col("change_type") == "updated").select(
        *FACT.natural_key
    )
    unchanged_df = lookup_join(
        existing_df, updated_keys_df, FACT.natural_key, "left_anti"
    )
    rewritten_df, counts = run_concurrently(
        spark,
        lambda: namespace.rewrite(FACT, union([upserts_df, unchanged_df])),
        lambda: dict(few_rows(upserts_df.groupBy("change_type").count())),
    )
    log.info(
        "inserted %d facts, updated %d",
        counts.get("inserted", 0),
        counts.get("updated", 0),
    )
    unaffected_df = warehouse.star().facts_with_month.join(
        F.broadcast(affected_months_df), MONTH.name, "left_anti"
    )
    return union([rewritten_df, unaffected_df.drop(MONTH.name)]).fillna(
        "unchanged", ["change_type"]
    )


def _add_to_quarantine(namespace: Namespace, rejected_df: DataFrame) -> None:
    namespace.declare(QUARANTINED_RECORDS)
    existing_ids_df = broadcast_if_small(
        namespace.read(QUARANTINED_RECORDS.name).select("record_id")
    )
    namespace.append(
        QUARANTINED_RECORDS, rejected_df.join(existing_ids_df, "record_id", "left_anti")
    )


def _insert_new_machines(warehouse: Warehouse, records: DataFrame, max_sk: int) -> None:
    existing_ids_df = broadcast_if_small(warehouse.star().machines.select("machine_id"))
    unmatched_df = records.join(existing_ids_df, "machine_id", "left_anti")
    warehouse.namespace.append(MACHINE, dim_machine(unmatched_df, start=max_sk + 1))


def _insert_new_dates(warehouse: Warehouse, records: DataFrame) -> None:
    new_dates_df = build_dim_date(records).join(
        warehouse.star().dates, "date_key", "left_anti"
    )
    warehouse.namespace.append(DATE, new_dates_df)


def _build_fact_upserts(
    keyed_df: DataFrame, machines: DataFrame, existing_df: DataFrame, max_sk: int
) -> DataFrame:
    """Convert records to facts, reusing ``fact_sk`` for updates and assigning one for inserts.

    There is one record per date, machine and shift, so no machine is a hot key in these joins.
    """
    machine_keys_df = broadcast_if_small(machines.select("machine_id", "machine_sk"))
    existing_keys_df = existing_df.groupBy(*FACT.natural_key).agg(
        F.min("fact_sk").alias("fact_sk")
    )
    joined_df = (
        rename_measures(keyed_df)
        .join(machine_keys_df, "machine_id")
        .select("record_id", *_FACT_NON_PK_COLUMNS)
        .join(existing_keys_df, list(FACT.natural_key), "left")
    )
    joined_df = materialize(joined_df)
    is_new = F.isnull("fact_sk")
    inserts_df = number_by_id(
        joined_df.filter(is_new), "record_id", "place"
    ).withColumns(
        {"fact_sk": F.col("place") + max_sk, "change_type": F.lit("inserted")}
    )
    updates_df = joined_df.filter(~is_new).withColumn("change_type", F.lit("updated"))
    return union([inserts_df, updates_df]).select(*FACT.columns, "change_type")


def _get_max_keys(df: DataFrame, *key_cols: str) -> list[int]:
    return [max_key or 0 for max_key in df.select(*map(F.max, key_cols)).first()]

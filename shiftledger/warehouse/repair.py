"""Repair key constraint violations in a stored fact table without its source files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.frames import union
from shiftledger.operators.joins import lookup_join
from shiftledger.operators.staging import materialize, scratch_scope
from shiftledger.quality.gates import require_passed
from shiftledger.quality.validation import (
    run_load_checks,
    check_primary_keys,
    with_orphan_flag,
)
from shiftledger.schema import FACT, Partition, Table
from shiftledger.star import Star
from shiftledger.warehouse.store import Warehouse

log = logging.getLogger(__name__)

KEPT = "kept"

# repair_id is derived from the removed rows, so a rerun overwrites its own partition.
QUARANTINED_FACTS = Table(
    "quarantined_facts",
    {**FACT.columns, "outcome": "STRING"},
    partitions=(Partition("repair_id", "STRING", "repair_id"),),
)


@scratch_scope()
def repair_facts(warehouse: Warehouse) -> DataFrame:
    """Quarantine facts that violate key constraints, and return both valid and quarantined facts.

    Invalid rows are quarantined first, and the repaired star schema is published only after it
    passes validation. An interrupted repair therefore loses no rows and can be retried, and
    rerunning a completed repair is a no-op.
    """
    warehouse.finish_rewrites()
    namespace = warehouse.namespace
    star = warehouse.star()
    namespace.declare(QUARANTINED_FACTS)
    valid_df, invalid_df = _split_valid_and_quarantined_facts(star)
    invalid_df = materialize(invalid_df)
    checksum = F.sum(F.xxhash64(*invalid_df.columns).cast("decimal(38, 0)"))
    invalid_count, checksum = invalid_df.agg(F.count("*"), checksum).first()
    log.info("%d facts break a key", invalid_count)
    if invalid_count:
        labelled_df = invalid_df.withColumn(
            "repair_id", F.lit(f"{invalid_count}_rows_{abs(checksum)}")
        )
        namespace.replace_partitions(QUARANTINED_FACTS, labelled_df)
        version, repaired_star = warehouse.write_version(star.replacing(FACT, valid_df))
        load_checks = run_load_checks(
            repaired_star, {FACT.name: star.facts.count() - invalid_count}
        )
        require_passed(
            union([load_checks, check_primary_keys(repaired_star, [FACT])]),
            "the repair failed",
        )
        warehouse.publish_version(version)
    quarantined_df = namespace.read(QUARANTINED_FACTS.name).drop("repair_id")
    return union(
        [warehouse.star().facts.withColumn("outcome", F.lit(KEPT)), quarantined_df]
    )


def _split_valid_and_quarantined_facts(star: Star) -> tuple[DataFrame, DataFrame]:
    """Return the valid facts, and the invalid facts labelled with their ``outcome``.

    Orphans are removed first. The rest are deduplicated by ``fact_sk``, keeping the row that sorts
    first, and then by date, machine and shift, keeping the highest ``fact_sk``.
    """
    primary_key, *value_columns = columns = list(FACT.columns)
    flagged_df = with_orphan_flag(star)
    non_orphan_df = flagged_df.filter(~F.col("is_orphan")).select(columns)
    group_size = F.count("*").alias("rivals")
    has_duplicates = F.col("rivals") > 1

    deduplicated_df = non_orphan_df.groupBy(primary_key).agg(
        F.min(F.struct(value_columns)).alias("row"), group_size
    )
    deduplicated_df = materialize(
        deduplicated_df.select(primary_key, "row.*", "rivals")
    )
    pk_conflicts_df = lookup_join(
        non_orphan_df,
        materialize(deduplicated_df.filter(has_duplicates).select(primary_key)),
        [primary_key],
        "inner",
    )
    duplicates_df = pk_conflicts_df.select(columns).exceptAll(
        deduplicated_df.filter(has_duplicates).select(columns)
    )

    latest_keys_df = deduplicated_df.groupBy(*FACT.natural_key).agg(
        F.max(primary_key).alias("newest"), group_size
    )
    joined_df = lookup_join(
        deduplicated_df.select(columns),
        materialize(latest_keys_df.filter(has_duplicates)),
        FACT.natural_key,
    )
    is_superseded = F.col(primary_key) < F.coalesce("newest", primary_key)
    invalid_by_outcome = {
        "orphan": flagged_df.filter("is_orphan"),
        "repeated_key": duplicates_df,
        "superseded": joined_df.filter(is_superseded),
    }
    invalid_df = union(
        df.withColumn("outcome", F.lit(outcome))
        for outcome, df in invalid_by_outcome.items()
    )
    return joined_df.filter(~is_superseded).select(columns), invalid_df.select(
        *columns, "outcome"
    )

"""Entity resolution for machine IDs that may refer to the same physical machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.components import connected_components
from shiftledger.operators.joins import broadcast_if_small, with_group_aggregates
from shiftledger.operators.staging import materialize


def group_machine_identities(records: DataFrame) -> DataFrame:
    """Group IDs linked transitively by shared names, using the lowest ID as the group ID.

    Each ID is linked only to the lowest ID for each of its names, so a name shared by n IDs
    produces n edges rather than one per pair.
    """
    id_names = (
        records.filter(F.isnotnull("machine_id"))
        .select("machine_id", "machine_name")
        .distinct()
    )
    edges = with_group_aggregates(
        materialize(id_names), ["machine_name"], first_id=F.min("machine_id")
    )
    components = connected_components(
        edges.filter(F.isnotnull("first_id")), "machine_id", "first_id"
    )

    # Each name belongs to exactly one group, so count it once, on its lowest ID.
    members = (
        edges.groupBy("machine_id")
        .agg(F.count_if(F.col("machine_id") == F.col("first_id")).alias("names"))
        .join(
            broadcast_if_small(components.toDF("machine_id", "root")),
            "machine_id",
            "left",
        )
        .select(
            "machine_id", "names", F.coalesce("root", "machine_id").alias("group_id")
        )
    )
    with_counts = with_group_aggregates(
        materialize(members),
        ["group_id"],
        group_ids=F.count("*"),
        group_names=F.sum("names"),
    )
    return with_counts.select("machine_id", "group_id", "group_ids", "group_names")

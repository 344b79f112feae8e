"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., *Connected Components in MapReduce and Beyond* (SoCC 2014). The number of
steps grows with the logarithm of the longest chain, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.joins import lookup_join, with_group_aggregates
from shiftledger.operators.staging import materialize


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where root is its component's smallest node."""
    edges_df = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges_df = materialize(edges_df.filter(F.col("node") != F.col("root")).distinct())
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Repoint each edge to its root's smallest neighbour, if that is smaller than the root."""
    min_roots_df = (
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "least_root")
    )
    joined_df = lookup_join(edges_df, min_roots_df, ["root"])
    return joined_df.select(
        "node", F.coalesce("least_root", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest root, and connect its other roots to that root."""
    with_min_root_df = with_group_aggregates(
        edges_df, ["node"], least_root=F.min("root")
    )
    source_node = F.when(F.col("root") == F.col("least_root"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_root_df.select(
        source_node.alias("node"), F.col("least_root").alias("root")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has no other incoming or outgoing edge."""
    endpoints_df = edges_df.unpivot([], ["node", "root"], "role", "member")
    has_extra_edges = F.bool_or(F.col("role") == "node") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("member")
        .agg(has_extra_edges.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )

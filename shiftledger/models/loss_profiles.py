"""K-means clustering of machines by capacity loss profile."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.analytics.totals import measure_totals
from shiftledger.functions.columns import alias_columns
from shiftledger.functions.measures import oee_components, unplanned_downtime_pct
from shiftledger.operators.staging import materialize
from shiftledger.schema import REASON
from shiftledger.star import Star

log = logging.getLogger(__name__)

PROFILE_FEATURES = (
    "availability_pct",
    "performance_pct",
    "quality_pct",
    "unplanned_pct",
)

_SPREAD_TOLERANCE = 1e-9
_MAX_RESTARTS = 8


def compute_loss_profiles(star: Star) -> DataFrame:
    """Compute OEE components and unplanned downtime share, dropping machines with any null."""
    totals_df = measure_totals(star, ["machine_id"], matching=[REASON])
    unplanned_pct = unplanned_downtime_pct(F.col).alias("unplanned_pct")
    return totals_df.select(
        "machine_id", *alias_columns(oee_components(F.col)), unplanned_pct
    ).dropna()


def cluster_machine_profiles(
    star: Star, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return each machine's loss profile and k-means cluster, fitted on standardised features."""
    profiles_df = materialize(compute_loss_profiles(star))
    num_machines, *feature_stats = profiles_df.select(
        F.count("*"),
        *(
            F.struct(F.avg(feature), F.stddev_pop(feature))
            for feature in PROFILE_FEATURES
        ),
    ).first()
    scaled_features = [
        (F.col(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(PROFILE_FEATURES, feature_stats)
        if num_machines and stddev > _SPREAD_TOLERANCE
    ]
    if not scaled_features:
        return profiles_df.withColumn("cluster_no", F.lit(0))

    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(scaled_features))
    )
    model = _fit_kmeans(
        features_df,
        num_clusters,
        seed,
        total_variation=num_machines * len(scaled_features),
    )
    return model.transform(features_df).select(*profiles_df.columns, "cluster_no")


def summarize_clusters(assignments_df: DataFrame) -> DataFrame:
    """Return the size and mean profile of each cluster."""
    means = (F.avg(feature).alias(feature) for feature in PROFILE_FEATURES)
    return assignments_df.groupBy("cluster_no").agg(
        F.count("*").alias("machines"), *means
    )


def _fit_kmeans(
    features_df: DataFrame, num_clusters: int, seed: int, total_variation: float
) -> KMeansModel:
    """Fit k-means, reseeding while a cluster is empty or over half the variance is unexplained."""
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters, maxIter=100, solver="row", predictionCol="cluster_no"
    )
    attempts = []
    for restart in range(_MAX_RESTARTS):
        model = kmeans.setSeed(seed + restart).fit(features_df)
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        cost = model.summary.trainingCost
        attempts.append((num_empty, cost, restart, model))
        if cost < _SPREAD_TOLERANCE or (not num_empty and cost <= total_variation / 2):
            break
    else:
        log.warning(
            "no start gave %d clusters that explain half the variation", num_clusters
        )
    return min(attempts)[-1]

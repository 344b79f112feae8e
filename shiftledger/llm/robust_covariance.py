"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

The estimate is the mean and covariance of the most tightly clustered subset of a group's points.
It is computed with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999), starting
from the points nearest the median, and then reweighted. The identity matrix is added to every
covariance, as in the regularized estimator of Boudt et al. (2020), so constant features and tiny
groups need no special handling. Scale each feature so that one unit is ordinary variation.

Each step is a single pass over all points. It aggregates moments by group and distance bin, then
selects the closest subset from those aggregates, so a group's points are never sorted or collected
in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.llm.sharing import stored
from shiftledger.operators.joins import lookup_join

SUPPORT = 0.6
CONCENTRATION_STEPS = 4
REWEIGHTING_QUANTILE = 0.975

# Log-scale binning: squared distances about three percent apart fall into different bins.
_BANDS_PER_E = 32
# Values are rounded to this grid before taking medians, to bound the aggregation state.
_MEDIAN_GRID = 0.25


def fit_groups(
    points_df: DataFrame,
    n_features: int,
    support_fraction: float = SUPPORT,
    n_steps: int = CONCENTRATION_STEPS,
) -> DataFrame:
    """Fit ``(group, center, precision)`` from a materialized DataFrame of ``(group, point)``.

    ``support_fraction`` is the fraction of each group that the estimate is based on. The remaining
    points may be arbitrary outliers.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    axes = range(n_features)
    medians = [
        F.median(F.rint(F.col("point")[i] / _MEDIAN_GRID)) * _MEDIAN_GRID for i in axes
    ]
    identity = F.array(*(F.lit([float(i == j) for j in axes]) for i in axes))
    initial_df = points_df.groupBy("group").agg(
        F.array(*medians).alias("center"), identity.alias("precision")
    )

    distance_sq = squared_distance(n_features)
    moments = _moments(n_features)
    distance_bin = F.floor(F.log(distance_sq + 1e-3) * _BANDS_PER_E).alias("band")
    group_window = Window.partitionBy("group")
    support_size = F.ceil(F.sum("n").over(group_window) * support_fraction)
    preceding_count = F.sum("n").over(group_window.orderBy("band")) - F.col("n")
    bin_weight = F.greatest(
        F.least((support_size - preceding_count) / F.col("n"), F.lit(1.0)), F.lit(0.0)
    )
    c_step_aggs = _estimate(n_features, F.col("share"), support_fraction)

    model_df = stored(initial_df)
    for _ in range(n_steps):
        bins_df = (
            lookup_join(points_df, model_df, ["group"], "inner")
            .groupBy("group", distance_bin)
            .agg(*moments)
        )
        model_df = stored(
            bins_df.withColumn("share", bin_weight).groupBy("group").agg(*c_step_aggs)
        )

    is_inlier = distance_sq <= chi_square_quantile(REWEIGHTING_QUANTILE, n_features)
    moments_df = (
        lookup_join(points_df, model_df, ["group"], "inner")
        .filter(is_inlier)
        .groupBy("group")
        .agg(*moments)
    )
    reweighting_aggs = _estimate(n_features, F.lit(1.0), REWEIGHTING_QUANTILE)
    return stored(moments_df.groupBy("group").agg(*reweighting_aggs))


def squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, given the row's ``center`` and ``precision``."""
    deviations = [F.col("point")[i] - F.col("center")[i] for i in range(n_features)]
    return sum(
        deviations[i] * deviations[j] * F.col("precision")[i][j] * (1 if i == j else 2)
        for i, j in _upper_triangle_indices(n_features)
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    exponents = (shape + k for k in range(int(value) + 100))
    return sum(math.exp(p * math.log(x) - x - math.lgamma(p + 1)) for p in exponents)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        if chi_square_cdf(middle, dof) < probability:
            low = middle
        else:
            high = middle
    return high


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i, size)]


def _moments(n_features: int) -> list[Column]:
    point = F.col("point")
    return [
        F.count("*").alias("n"),
        *(F.sum(point[i]).alias(f"sum_{i}") for i in range(n_features)),
        *(
            F.sum(point[i] * point[j]).alias(f"sum_{i}_{j}")
            for i, j in _upper_triangle_indices(n_features)
        ),
    ]


def _estimate(n_features: int, weight: Column, coverage: float) -> list[Column]:
    """Build aggregate expressions for the center and precision matrix from weighted moments.

    Truncating a normal distribution to its central ``coverage`` fraction reduces its variance, so
    the covariance is scaled up by a consistency factor.
    """

    def weighted_mean(moment: str) -> Column:
        return F.sum(weight * F.col(moment)) / F.sum(weight * F.col("n"))

    consistency_factor = coverage / chi_square_cdf(
        chi_square_quantile(coverage, n_features), n_features + 2
    )
    axes = range(n_features)
    center = [weighted_mean(f"sum_{i}") for i in axes]
    entries = {
        (i, j): (weighted_mean(f"sum_{i}_{j}") - center[i] * center[j])
        * consistency_factor
        + float(i == j)
        for i, j in _upper_triangle_indices(n_features)
    }
    covariance = F.array(
        *(F.array(*(entries[min(i, j), max(i, j)] for j in axes)) for i in axes)
    )
    return [
        F.array(*center).alias("center"),
        _invert_matrix(covariance, n_features).alias("precision"),
    ]


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Invert by in-place Gauss-Jordan elimination. A positive definite matrix needs no row swaps."""

    def eliminate(rows: Column, k: Column) -> Column:
        def update_entry(i: Column, j: Column) -> Column:
            scaled = F.when(j == k, 1.0).otherwise(rows[k][j]) / rows[k][k]
            reduced = F.when(j == k, 0.0).otherwise(rows[i][j]) - rows[i][k] * scaled
            return F.when(i == k, scaled).otherwise(reduced)

        return F.transform(
            rows, lambda row, i: F.transform(row, lambda _, j: update_entry(i, j))
        )

    pivots = F.lit(list(range(size)))
    return F.aggregate(pivots, matrix.cast("array<array<double>>"), eliminate)

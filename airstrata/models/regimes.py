"""Flight regime clustering: k-means over altitude, speed and vertical rate.

Centroids are initialized on a coarse, fixed-size histogram, where restarts are cheap. Lloyd's
algorithm then runs over all reports in Spark. With this initialization it converges in one or
two passes instead of dozens, so the input does not need to be cached.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from airstrata.functions.flight import is_airborne
from airstrata.functions.values import all_of, clamp, finite_or_null, is_finite
from airstrata.workspace import materialize

FEATURES = ("baro_altitude", "velocity", "vertical_rate")

# Bins widen away from the mean and are capped at this index, so the histogram has at most 33^3 cells.
_MAX_BIN_INDEX = 16
_BINS_PER_STDDEV = 4

_NUM_RESTARTS = 8
_SEEDING_STEPS = 40
_MAX_ITERATIONS = 100

# Any finite double divided by this can be squared without overflow.
_MAX_MAGNITUDE = 1e200

# Squared distances below this may just be floating-point error in the mean.
_ROUNDING_TOLERANCE = 1e-20


def fit_regimes(
    silver_df: DataFrame, k: int = 6, tolerance: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return ``k`` centroids, numbered by ascending altitude, with their report counts.

    Distances are measured in standard deviations, and each centroid ends up within ``tolerance``
    of its cluster mean. Fewer are returned only if there are fewer than ``k`` distinguishable points.
    """
    points_df = silver_df.filter(
        is_airborne() & all_of(map(is_finite, FEATURES))
    ).select(*FEATURES)
    mean, scale = _mean_and_scale(points_df)
    centroids = _initialize_centroids(
        points_df, mean, scale, k, np.random.default_rng(seed)
    )
    for _ in range(_MAX_ITERATIONS):
        centroids = centroids[np.lexsort(centroids.T[::-1])]
        clusters_df = materialize(_compute_cluster_stats(points_df, centroids, scale))
        clusters = clusters_df.collect()
        if 0 < len(clusters) < len(centroids) and all(
            cluster["radius"] < _ROUNDING_TOLERANCE for cluster in clusters
        ):
            # An extreme outlier can make the other points numerically indistinguishable.
            centroids = centroids[[cluster["cluster"] for cluster in clusters]]
            continue
        new_centroids = _update_centroids(clusters, centroids)
        max_shift = np.linalg.norm((new_centroids - centroids) / scale, axis=1).max()
        if not clusters or (len(clusters) == len(centroids) and max_shift <= tolerance):
            break
        centroids = new_centroids
    else:
        raise RuntimeError(f"The centres did not settle in {_MAX_ITERATIONS} passes.")
    index = F.col("cluster")
    return clusters_df.select(
        (index + 1).alias("cluster_no"),
        *[
            F.get(F.lit(values.tolist()), index).alias(name)
            for name, values in zip(FEATURES, centroids.T)
        ],
        "reports",
    )


def _feature_means() -> Column:
    return F.array(*[F.avg(name) for name in FEATURES])


def _mean_and_scale(points_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's mean and standard deviation. Constant features get a scale of 1."""
    stddev_exprs = [
        F.coalesce(
            finite_or_null(F.stddev_pop(name)),
            F.stddev_pop(F.col(name) / _MAX_MAGNITUDE) * _MAX_MAGNITUDE,
        )
        for name in FEATURES
    ]
    stats = points_df.agg(_feature_means(), F.array(*stddev_exprs)).first()
    mean, stddev = np.nan_to_num(np.array(stats, dtype=float))
    return mean, np.where(stddev > 0, stddev, 1.0)


def _compute_cluster_stats(
    points_df: DataFrame, centroids: np.ndarray, scale: np.ndarray
) -> DataFrame:
    """Return the size, mean, squared radius and farthest point of each non-empty cluster."""

    def squared_distance_sql(centroid: np.ndarray) -> str:
        offsets = [
            f"(({name} - {coord}D) / {stddev}D)"
            for name, coord, stddev in zip(FEATURES, centroid, scale)
        ]
        return " + ".join(f"{offset} * {offset}" for offset in offsets)

    return (
        points_df.selectExpr(
            "*",
            f"array({', '.join(map(squared_distance_sql, centroids))}) AS distances",
        )
        .withColumn("distance", F.array_min("distances"))
        .groupBy(
            (F.array_position("distances", F.col("distance")) - 1)
            .cast("int")
            .alias("cluster")
        )
        .agg(
            F.count("*").alias("reports"),
            _feature_means().alias("mean"),
            F.max("distance").alias("radius"),
            F.array(*[F.max_by(name, "distance") for name in FEATURES]).alias(
                "farthest"
            ),
        )
    )


def _update_centroids(clusters: list[Row], centroids: np.ndarray) -> np.ndarray:
    """Move each centroid to its cluster mean, and reseed one empty cluster at the farthest point."""
    new_centroids = centroids.copy()
    for cluster in clusters:
        new_centroids[cluster["cluster"]] = cluster["mean"]
    empty_clusters = set(range(len(centroids))) - {
        cluster["cluster"] for cluster in clusters
    }
    if clusters and empty_clusters:
        new_centroids[min(empty_clusters)] = max(
            clusters, key=lambda cluster: cluster["radius"]
        )["farthest"]
    return new_centroids


def _initialize_centroids(
    points_df: DataFrame,
    mean: np.ndarray,
    scale: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> np.ndarray:
    def assign_bin(name: str, feature_mean: float, stddev: float) -> Column:
        bin_index = F.rint(
            F.asinh((F.col(name) - feature_mean) / stddev) * _BINS_PER_STDDEV
        )
        return clamp(bin_index, -_MAX_BIN_INDEX, _MAX_BIN_INDEX)

    bins = map(assign_bin, FEATURES, mean.tolist(), scale.tolist())
    histogram_df = points_df.groupBy(*bins).agg(
        F.count("*").alias("weight"), _feature_means().alias("at")
    )
    cells = sorted(histogram_df.collect())
    if len(cells) < k:
        return np.array(points_df.distinct().orderBy(*FEATURES).take(k) or [mean])
    scaled_means = np.array([cell["at"] for cell in cells]) / scale
    weights = np.array([cell["weight"] for cell in cells], dtype=float)
    runs = [
        _weighted_k_means(scaled_means, weights, k, rng) for _ in range(_NUM_RESTARTS)
    ]
    return min(runs, key=lambda run: run[0])[1] * scale


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the histogram and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    seed_indices, sampling_weights = [], weights
    for _ in range(k):
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[seed_indices]).min(axis=1)
    centroids = points[seed_indices]
    for _ in range(_SEEDING_STEPS):
        labels = squared_distances(centroids).argmin(axis=1)
        for index in np.unique(labels):
            centroids[index] = np.average(
                points[labels == index], 0, weights[labels == index]
            )
    return weights @ squared_distances(centroids).min(axis=1), centroids

"""Weighted k-means clustering of coordinates, with an explicit convergence check."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, lit, max_by, struct

from marketloom.functions.numeric import weighted_mean
from marketloom.sources.scratch import checkpoint

Position = tuple[float, float]

_MAX_ITERATIONS = 200


def cluster_positions(
    points: DataFrame, weight_col: str, clusters: int, tolerance: float, seed: int
) -> DataFrame:
    """Add each point's 1-based ``cluster`` and its centroid as ``centre_lat`` and ``centre_lng``.

    Points must have a non-null ``lat`` and ``lng`` and a positive ``weight_col``; distance is Euclidean
    in degrees. Every point is assigned to its nearest centroid, every centroid is within ``tolerance``
    of its points' weighted mean, and there are ``clusters`` non-empty clusters, capped at the number of
    distinct positions. MLlib's k-means guarantees none of this, so its centroids are refined until it holds.
    """
    # Centroid initialization depends on row order, so sort to make it reproducible for a given seed.
    points = checkpoint(points.sortWithinPartitions("lat", "lng"))
    centroids = [(0.0, 0.0)]
    if clusters > 1 and not points.isEmpty():
        features = points.select(
            array_to_vector(array("lat", "lng")).alias("features"), weight_col
        )
        # The default solver fails when there are fewer distinct positions than clusters.
        k_means = KMeans(
            k=clusters,
            weightCol=weight_col,
            tol=tolerance,
            maxIter=_MAX_ITERATIONS,
            seed=seed,
            solver="row",
        )
        centroids = [
            (float(lat), float(lng))
            for lat, lng in k_means.fit(features).clusterCenters()
        ]

    for _ in range(_MAX_ITERATIONS):
        assignments = _assign_clusters(points, sorted(centroids))
        cluster_stats = _describe_clusters(assignments, weight_col)
        split_centroids = [
            tuple(cluster.outermost) for cluster in cluster_stats if cluster.can_split
        ][: clusters - len(cluster_stats)]
        if not split_centroids and all(
            math.dist(cluster.centre, cluster.mean) <= tolerance
            for cluster in cluster_stats
        ):
            return assignments.drop("cost")
        centroids = [tuple(cluster.mean) for cluster in cluster_stats] + split_centroids
    raise RuntimeError(
        f"The cluster centres were still moving after {_MAX_ITERATIONS} steps."
    )


def _assign_clusters(points: DataFrame, centroids: Sequence[Position]) -> DataFrame:
    candidates = [
        struct(
            ((col("lat") - lat) ** 2 + (col("lng") - lng) ** 2).alias("cost"),
            lit(cluster_id).alias("cluster"),
            lit(lat).alias("centre_lat"),
            lit(lng).alias("centre_lng"),
        )
        for cluster_id, (lat, lng) in enumerate(centroids, start=1)
    ]
    return points.withColumn("_nearest", array_min(array(*candidates))).select(
        *points.columns, "_nearest.*"
    )


def _describe_clusters(assignments: DataFrame, weight_col: str) -> list[Row]:
    """Collect statistics for each non-empty cluster, sorted by descending cost."""
    position = struct("lat", "lng")
    clusters = assignments.groupBy(
        struct("centre_lat", "centre_lng").alias("centre")
    ).agg(
        array(weighted_mean("lat", weight_col), weighted_mean("lng", weight_col)).alias(
            "mean"
        ),
        (F.min(position) != F.max(position)).alias("can_split"),
        max_by(position, struct("cost", "lat", "lng")).alias("outermost"),
        F.sum(col("cost") * col(weight_col)).alias("cost"),
    )
    return sorted(
        clusters.collect(), key=lambda cluster: (-cluster.cost, cluster.centre)
    )

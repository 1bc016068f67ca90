"""Deterministic k-means with no empty clusters. Spark's built-in KMeans guarantees neither."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.functions.vectors import mean_vector
from oddspend.operators.arrays import to_column, to_matrix
from oddspend.operators.detector import BY_VENDOR, Detector
from oddspend.operators.geometry import exact_distances

# Clustering has converged once at most this fraction of lines is closer to another cluster's centroid.
_CONVERGENCE_FRACTION = 0.005


def assign_clusters(
    lines: DataFrame, num_clusters: int, detector: Detector = BY_VENDOR
) -> DataFrame:
    """Add `cluster_no` and the `distance` to the cluster centroid to materialised lines with valid vectors.

    Clusters are numbered from 1 in order of their smallest line_id. There are fewer than `num_clusters` only if there
    are fewer distinct vectors. Each iteration scans all lines and shuffles one row per task and cluster.
    """
    vector_column = detector.vector
    centroids = _sample_centroids(
        lines, np.empty((0, detector.dimensions)), num_clusters, vector_column
    )
    if not len(centroids):
        return lines.withColumns({"cluster_no": F.lit(1), "distance": F.lit(0.0)})

    # When `centroids` are the cluster means for `previous_centroids`, one pass checks convergence and computes the next means.
    previous_centroids = cluster_numbers = None
    while True:
        with_distances = (
            lines.withColumn("_now", _centroid_distances(centroids, vector_column))
            .withColumn(
                "_before",
                (
                    F.col("_now")
                    if previous_centroids is None
                    else _centroid_distances(previous_centroids, vector_column)
                ),
            )
            .withColumn(
                "distance", F.element_at("_now", _nearest_centroid_index("_before"))
            )
        )
        summary = with_distances.groupBy(_nearest_centroid_index("_now")).agg(
            F.min("line_id").alias("first_line"),
            F.count("*").alias("lines"),
            F.count_if(F.col("distance") - F.array_min("_now") > 1e-7).alias(
                "unsettled"
            ),
            mean_vector(vector_column, detector.dimensions).alias("mean"),
        )
        cluster_stats = sorted(summary.collect())
        converged = sum(
            row.unsettled for row in cluster_stats
        ) <= _CONVERGENCE_FRACTION * sum(row.lines for row in cluster_stats)
        if previous_centroids is not None and converged:
            cluster_no = F.element_at(
                F.lit(cluster_numbers), _nearest_centroid_index("_before")
            )
            return with_distances.select(
                *lines.columns, cluster_no.alias("cluster_no"), "distance"
            )

        means = np.array([row.mean for row in cluster_stats])
        cluster_numbers = (
            np.argsort(np.argsort([row.first_line for row in cluster_stats])) + 1
        ).tolist()
        next_centroids = _sample_centroids(lines, means, len(centroids), vector_column)
        previous_centroids = (
            centroids[[row[0] - 1 for row in cluster_stats]]
            if len(next_centroids) == len(means)
            else None
        )
        centroids = next_centroids


def _sample_centroids(
    lines: DataFrame, centroids: np.ndarray, num_clusters: int, vector_column: str
) -> np.ndarray:
    """Add centroids by k-means++ over all lines, until there are `num_clusters` or every vector equals a centroid.

    Taking the line with the largest ratio of weight to an exponential variate samples in proportion to the weights.
    The variates are derived from hashes of the line ids, so sampling is deterministic.
    """
    while len(centroids) < num_clusters:
        min_distance = (
            F.array_min(_centroid_distances(centroids, vector_column))
            if len(centroids)
            else F.lit(1.0)
        )
        uniform = (
            F.pmod(F.xxhash64("line_id", F.lit(len(centroids))), F.lit(1 << 40)) + 0.5
        ) / (1 << 40)
        sampling_key = F.col("gap") / F.sqrt(-F.log(uniform))
        sampled_row = (
            lines.select("line_id", vector_column, min_distance.alias("gap"))
            .orderBy(sampling_key.desc(), "line_id")
            .first()
        )
        if sampled_row is None or not sampled_row.gap:
            break
        centroids = np.vstack([centroids, sampled_row[vector_column]])
    return centroids


def _nearest_centroid_index(distances_column: str) -> Column:
    return F.array_position(distances_column, F.array_min(distances_column)).cast("int")


def _centroid_distances(centroids: np.ndarray, vector_column: str) -> Column:
    @F.arrow_udf("array<double>")
    def distances(vectors: pa.Array) -> pa.Array:
        return to_column(
            exact_distances(to_matrix(vectors, centroids.shape[1]), centroids)
        )

    return distances(vector_column)

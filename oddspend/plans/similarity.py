"""Similarity search and clustering jobs for suspect purchases, using Euclidean distance between stored vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.operators.clustering import assign_clusters
from oddspend.operators.labels import get_line_labels
from oddspend.operators.neighbours import find_nearest_normal
from oddspend.operators.scoring import score
from oddspend.operators.similar import find_similar_lines
from oddspend.sources.dataset import load
from oddspend.sources.schemas import VECTOR_COLUMN
from oddspend.sources.scratch import checkpoint


def nearest_normal_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each flag by showing the most similar unflagged purchase from the same vendor."""
    return find_nearest_normal(load(spark, data_dir, "embedded_orders"))


def find_similar_purchases(
    spark: SparkSession, data_dir: str, num_matches: int = 5
) -> DataFrame:
    """For each purchase that auditors labelled improper, find the most similar lines from other vendors.

    The search is approximate: nearly all matches are true nearest neighbours, and every distance is exact.
    """
    lines = load(spark, data_dir, "embedded_orders")
    positive_labels = get_line_labels(load(spark, data_dir, "line_audits")).where(
        F.col("ground_truth") == 1
    )
    return find_similar_lines(
        lines.join(positive_labels, "line_id", "left_semi"), lines, num_matches
    )


def cluster_flagged_purchases(
    spark: SparkSession, data_dir: str, num_clusters: int = 8
) -> DataFrame:
    """Cluster flagged purchases across all vendors so that similar cases can be handled together.

    Return each line with its cluster ID and distance to the centroid. Cluster assignments are deterministic.
    """
    columns = ["line_id", "vendor_name", "psg_description", VECTOR_COLUMN]
    flagged = score(load(spark, data_dir, "embedded_orders"), keep=columns).where(
        "is_anomaly"
    )
    return assign_clusters(checkpoint(flagged.select(*columns)), num_clusters).drop(
        VECTOR_COLUMN
    )

"""Extract ground-truth labels from human audits and evaluate scores against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.metrics import is_labelled
from oddspend.operators.ordering import get_latest_by_key, add_running_total


def get_line_labels(audits: DataFrame) -> DataFrame:
    """Return `ground_truth` and `audited_at` from each line's latest labelled audit."""
    return get_latest_by_key(
        audits.where(is_labelled()), ["line_id"], ["audited_at", "audit_id"]
    ).drop("audit_id")


def roc_auc(df: DataFrame, keys: Sequence[str], score_column: str) -> DataFrame:
    """Compute ROC AUC and the positive and negative label counts for each key.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half.
    It is computed from running totals, without materialising the pairs.
    """
    label = F.col("ground_truth")
    label_counts = df.groupBy(*keys, score_column).agg(
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    )
    negative_fraction_below = F.try_divide(
        F.col("before") + F.col("negatives") / 2, "overall"
    )
    return (
        add_running_total(label_counts, keys, [score_column], "negatives")
        .groupBy(*keys)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.try_divide(
                F.sum(F.col("positives") * negative_fraction_below), F.sum("positives")
            ).alias("roc_auc"),
        )
    )

"""Jobs for tuning the detector's threshold and evaluating its ranking quality.

Candidate percentiles are specified per mille and are all evaluated against a single fit of the models.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.metrics import confusion_counts, metric, total
from oddspend.functions.times import utc_month
from oddspend.functions.vectors import exceeds_threshold
from oddspend.operators.backtest import backtest_anomaly_flags
from oddspend.operators.detector import BY_VENDOR, Detector
from oddspend.operators.labels import get_line_labels, roc_auc
from oddspend.operators.ordering import mark_best
from oddspend.operators.scoring import compute_reconstruction_errors, score
from oddspend.operators.shards import salted_join
from oddspend.sources.dataset import load, load_embedded
from oddspend.sources.schemas import ERROR
from oddspend.sources.scratch import checkpoint

# Minimum scored line counts for the medium and large vendor size bands.
MEDIUM_VENDOR, LARGE_VENDOR = 20, 200


def vendor_thresholds(
    spark: SparkSession, data_dir: str, dimensions: int = BY_VENDOR.dimensions
) -> DataFrame:
    """Return each scored vendor's exact threshold, mean and maximum error, and scored and flagged line counts."""
    return (
        score(
            load_embedded(spark, data_dir, dimensions),
            Detector(dimensions=dimensions),
            keep=[],
        )
        .where(F.isnotnull(ERROR))
        .groupBy("vendor_name")
        .agg(
            F.count("*").alias("scored_lines"),
            F.max("threshold").alias("threshold"),
            F.avg(ERROR).alias("mean_error"),
            F.max(ERROR).alias("max_error"),
            F.count_if("is_anomaly").alias("flagged_lines"),
        )
    )


def approx_vendor_thresholds(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each vendor's threshold with a bounded-size quantile sketch to avoid sorting large vendors.

    The relative rank error is at most 1 / `accuracy`. The count of lines above the estimate is exact.
    """
    errors = compute_reconstruction_errors(
        load(spark, data_dir, "embedded_orders"), BY_VENDOR, keep=[]
    )
    errors = checkpoint(errors.select("vendor_name", ERROR).dropna())
    approx_threshold = F.percentile_approx(ERROR, BY_VENDOR.level, accuracy)
    thresholds = errors.groupBy("vendor_name").agg(approx_threshold.alias("threshold"))
    return (
        salted_join(errors, thresholds, ["vendor_name"])
        .groupBy("vendor_name")
        .agg(
            F.count("*").alias("scored_lines"),
            F.max("threshold").alias("threshold"),
            F.count_if(exceeds_threshold(F.col(ERROR), F.col("threshold"))).alias(
                "flagged_lines"
            ),
        )
        .where(F.col("scored_lines") > 1)
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    per_milles: Sequence[int] = (900, 950, 990, 995, 999),
) -> DataFrame:
    """Count the lines, vendors and products that each candidate percentile would send to the judge."""
    lines, flags = _flag_at_thresholds(
        load(spark, data_dir, "embedded_orders"), ["psg_description"], per_milles
    )
    aliases = {per_mille: f"flagged_at_{per_mille}" for per_mille in per_milles}

    def aggregate_workload(per_mille: int) -> Column:
        flagged_count = F.col(aliases[per_mille])
        return F.struct(
            F.lit(per_mille).alias("per_mille"),
            total(flagged_count).alias("flagged_lines"),
            F.count_if(flagged_count > 0).alias("flagged_vendors"),
            total(F.when(flagged_count > 0, F.col("products"))).alias(
                "products_to_judge"
            ),
        )

    return (
        lines.groupBy("vendor_name", "psg_description")
        .agg(
            *(
                F.count_if(flags[per_mille]).alias(name)
                for per_mille, name in aliases.items()
            )
        )
        .groupBy("vendor_name")
        .agg(
            F.count("psg_description").alias("products"),
            *(F.sum(name).alias(name) for name in aliases.values()),
        )
        .agg(F.array(*map(aggregate_workload, per_milles)).alias("settings"))
        .select(F.inline("settings"))
    )


def tune_threshold(
    spark: SparkSession,
    data_dir: str,
    per_milles: Sequence[int] = (800, 900, 950, 990, 995, 999),
) -> DataFrame:
    """Select the percentile with the best F1 score against the audit labels, breaking ties by highest percentile.

    Thresholds are computed from all of a vendor's lines; only lines with both a label and an error are evaluated.
    """
    lines, flags = _flag_at_thresholds(
        load(spark, data_dir, "embedded_orders"), ["line_id"], per_milles
    )
    confusion_structs = (
        F.struct(
            F.lit(per_mille).alias("per_mille"),
            *confusion_counts(F.col("ground_truth"), flag),
        )
        for per_mille, flag in flags.items()
    )
    confusion_matrices = (
        lines.where(F.isnotnull(ERROR) & (F.col("fitted_lines") > 1))
        .join(get_line_labels(load(spark, data_dir, "line_audits")), "line_id")
        .agg(F.array(*confusion_structs).alias("settings"))
        .select(F.inline("settings"))
        .withColumn("f1_score", F.zeroifnull(metric("f1")))
    )
    return mark_best(confusion_matrices, "f1_score", F.desc("per_mille"))


def detector_auc_by_vendor_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of reconstruction error against audit labels for small, medium and large vendors.

    `roc_auc` is computed over all audited lines in each size band, with errors rounded to six decimals.
    """
    size = F.col("scored_lines")
    size_band = (
        F.when(size < MEDIUM_VENDOR, "small")
        .when(size < LARGE_VENDOR, "medium")
        .otherwise("large")
    )
    labelled_lines = (
        score(load(spark, data_dir, "embedded_orders"), keep=["line_id"])
        .where(F.isnotnull(ERROR))
        .join(get_line_labels(load(spark, data_dir, "line_audits")), "line_id")
        .select(
            size_band.alias("size_band"), F.round(ERROR, 6).alias(ERROR), "ground_truth"
        )
    )
    return roc_auc(labelled_lines, ["size_band"], ERROR)


def backtest_monthly_refits(
    spark: SparkSession,
    data_dir: str,
    percentile: float = BY_VENDOR.percentile,
    dimensions: int = BY_VENDOR.dimensions,
) -> DataFrame:
    """Backtest the detector with monthly refits and report alert counts and audit outcomes per month.

    Each line is scored using only its vendor's lines from earlier UTC months, so later data never changes a month's
    result. The confusion counts cover the scored lines that auditors have labelled.
    """
    lines = load_embedded(spark, data_dir, dimensions).withColumn(
        "order_month", utc_month("ordered_at")
    )
    is_anomaly = F.col("is_anomaly")
    return (
        backtest_anomaly_flags(
            lines, "order_month", Detector(dimensions=dimensions, percentile=percentile)
        )
        .join(get_line_labels(load(spark, data_dir, "line_audits")), "line_id", "left")
        .groupBy("order_month")
        .agg(
            F.count("*").alias("line_count"),
            F.count(is_anomaly).alias("scored_lines"),
            F.count_if(is_anomaly).alias("flagged_lines"),
            F.count_distinct(F.when(is_anomaly, F.col("vendor_name"))).alias(
                "flagged_vendors"
            ),
            *confusion_counts(F.col("ground_truth"), is_anomaly),
        )
    )


def _flag_at_thresholds(
    lines: DataFrame, keep: list[str], per_milles: Sequence[int]
) -> tuple[DataFrame, dict[int, Column]]:
    """Return the lines with reconstruction errors, and an anomaly flag expression per candidate percentile."""
    errors = compute_reconstruction_errors(
        lines, BY_VENDOR, keep, [per_mille / 1000 for per_mille in per_milles]
    )
    flags = (
        exceeds_threshold(F.col(ERROR), F.col("quantiles")[index])
        for index in range(len(per_milles))
    )
    return errors, dict(zip(per_milles, flags))

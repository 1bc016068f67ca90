"""Jobs that fit and summarize the scoring models. Only lines with a valid vector are included."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddspend.functions.times import utc_quarter
from oddspend.functions.vectors import TOLERANCE, distance, mean_vector, snap_to_zero
from oddspend.operators import pca
from oddspend.operators.detector import BY_VENDOR, Detector
from oddspend.operators.group_models import fit_models
from oddspend.operators.moments import aggregate_moments
from oddspend.operators.scoring import standardize
from oddspend.operators.vector_groups import VectorGroups
from oddspend.sources.dataset import load, load_embedded
from oddspend.sources.schemas import VECTOR_COLUMN
from oddspend.sources.tables import open_output_table


def vendor_dimension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each vendor's scaler: the mean and population standard deviation of every embedding dimension.

    Return one row per vendor and dimension. The z-score `divisor` is the standard deviation, or 1 if that is 0.
    """
    scalers = _load_vendor_groups(spark, data_dir).summarise(
        lambda moments: (
            moments.size,
            pca.snapped(moments.means),
            pca.snapped(moments.deviations),
        ),
        "line_count bigint, means array<double>, deviations array<double>",
    )
    dimension_stats = F.posexplode(F.arrays_zip("means", "deviations")).alias(
        "dim", "scaler"
    )
    return scalers.select("vendor_name", "line_count", dimension_stats).select(
        "vendor_name",
        "dim",
        "line_count",
        F.col("scaler.means").alias("mean_value"),
        F.col("scaler.deviations").alias("std_value"),
        F.coalesce(F.nullifzero("scaler.deviations"), F.lit(1.0)).alias("divisor"),
    )


def standardize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize vectors to z-scores per vendor, for use with any detector. Constant dimensions become 0."""
    return standardize(
        load(spark, data_dir, "embedded_orders"), ["line_id", "vendor_name"]
    )


def vendor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix used for each vendor's PCA, with one row per dimension.

    Vendors with a single line are excluded.
    """
    matrices = _load_vendor_groups(spark, data_dir).summarise(
        lambda moments: (moments.size, pca.snapped(moments.correlations)),
        "line_count bigint, matrix array<array<double>>",
    )
    return (
        matrices.where(F.col("line_count") > 1)
        .select(
            "vendor_name",
            "line_count",
            F.posexplode("matrix").alias("dim", "correlations"),
        )
        .select("vendor_name", "dim", "line_count", "correlations")
    )


def fit_vendor_models(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    dimensions: int = BY_VENDOR.dimensions,
) -> DataFrame:
    """Fit and save a scaler and two principal components for each vendor with at least two lines.

    Return an explained variance report in which zero-variance components are null.
    """
    fitted_models = fit_models(
        load_embedded(spark, data_dir, dimensions), Detector(dimensions=dimensions)
    )
    models = open_output_table(spark, target, "models").replace(fitted_models)
    pc1_variance = F.col("variances")[0]
    pc2_variance = F.col("variances")[1]
    return models.withColumn(
        "varying_dims", F.size(F.array_remove("deviations", 0.0))
    ).select(
        "vendor_name",
        "line_count",
        "varying_dims",
        pc1_variance.alias("variance1"),
        pc2_variance.alias("variance2"),
        F.try_divide(pc1_variance + pc2_variance, "varying_dims").alias(
            "explained_share"
        ),
        F.when(pc1_variance > 0, F.col("components")[0]).alias("component1"),
        F.when(pc2_variance > 0, F.col("components")[1]).alias("component2"),
    )


def choose_component_count(
    spark: SparkSession, data_dir: str, variance_ratio: float = 0.9
) -> DataFrame:
    """Find how many components explain `variance_ratio` of each vendor's variance, to validate the default of two.

    Vendors whose vectors are all identical have zero variance and are excluded.
    """
    default_components = BY_VENDOR.components

    def find_min_components(moments: pca.Moments) -> tuple:
        cumulative_variance = np.cumsum(pca.compute_eigenvalues(moments))
        if not cumulative_variance[-1]:
            return moments.size, 0, 0.0, 0.0
        cumulative_variance /= cumulative_variance[-1]
        index = np.searchsorted(cumulative_variance, variance_ratio - TOLERANCE)
        return (
            moments.size,
            index + 1,
            cumulative_variance[index],
            cumulative_variance[:default_components][-1],
        )

    schema = (
        "line_count bigint, components int, kept_share double, default_share double"
    )
    return (
        _load_vendor_groups(spark, data_dir)
        .summarise(find_min_components, schema)
        .where(F.col("components") > 0)
    )


def global_principal_components(
    spark: SparkSession, data_dir: str, num_components: int = 8
) -> DataFrame:
    """Compute the top principal components across all purchases, as a baseline for the per-vendor models.

    The result is exact and requires one scan, in which each task accumulates a single matrix.
    """

    def compute_top_components(moments: pca.Moments) -> tuple:
        variances, axes = pca.compute_all_components(moments)
        return (
            np.count_nonzero(moments.deviations),
            pca.snapped(variances[:num_components]),
            axes[:num_components],
        )

    detector = Detector(group="everything")
    lines = (
        load(spark, data_dir, "embedded_orders")
        .withColumn(detector.group, F.lit("all"))
        .where(detector.can_fit())
    )
    schema = "varying_dims int, variances array<double>, axes array<array<double>>"
    return (
        aggregate_moments(lines, detector, compute_top_components, schema)
        .where(F.col("varying_dims") > 0)
        .select(
            "varying_dims",
            F.posexplode(F.arrays_zip("variances", "axes")).alias(
                "position", "component"
            ),
        )
        .select(
            (F.col("position") + 1).alias("component_no"),
            F.col("component.variances").alias("explained_variance"),
            (F.col("component.variances") / F.col("varying_dims")).alias(
                "explained_share"
            ),
            F.col("component.axes").alias("loadings"),
        )
    )


def vendor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each vendor's mean vector between UTC quarters to detect stale models.

    The `shift` is the distance from the vendor's previous non-empty quarter, or null for its first quarter.
    """
    quarter_window = Window.partitionBy("vendor_name").orderBy("quarter_start")
    return (
        load(spark, data_dir, "embedded_orders")
        .where(BY_VENDOR.can_fit() & F.isnotnull("ordered_at"))
        .groupBy("vendor_name", utc_quarter("ordered_at").alias("quarter_start"))
        .agg(
            F.count("*").alias("line_count"), mean_vector(VECTOR_COLUMN).alias("centre")
        )
        .select(
            "vendor_name",
            "quarter_start",
            "line_count",
            F.lag("quarter_start").over(quarter_window).alias("previous_quarter"),
            distance("centre", F.lag("centre").over(quarter_window)).alias("shift"),
        )
        .withColumn("shift", snap_to_zero(F.col("shift")))
    )


def _load_vendor_groups(spark: SparkSession, data_dir: str) -> VectorGroups:
    return VectorGroups(load(spark, data_dir, "embedded_orders"), BY_VENDOR)

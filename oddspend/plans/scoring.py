"""Jobs that score and flag purchase lines.

Within each group (the vendor by default), valid vectors are z-scored and two principal components are fitted. A
line's reconstruction error is the mean squared residual of its z-scores. The line is flagged if its error exceeds
the group's linearly interpolated 99th percentile.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.models.embedders import Embedder, LoggedEmbedder
from oddspend.operators import pca
from oddspend.operators.detector import BY_VENDOR, Detector
from oddspend.operators.group_models import coverage, fit_alert_models, score_new_lines
from oddspend.operators.incremental import split_by_key
from oddspend.operators.scoring import (
    compute_sign_normalized_coordinates,
    score,
    resolve_score_column,
)
from oddspend.operators.trimming import compute_trimmed_scores
from oddspend.plans.stages import score_table
from oddspend.sources.dataset import open_input_table, load, load_embedded
from oddspend.sources.schemas import ERROR, VECTOR_COLUMN
from oddspend.sources.scratch import checkpoint
from oddspend.sources.tables import open_output_table


def score_orders(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
    group: str = BY_VENDOR.group,
    percentile: float = BY_VENDOR.percentile,
    dimensions: int = BY_VENDOR.dimensions,
    vector: str = VECTOR_COLUMN,
    product: str = "psg_description",
    source_format: str | None = None,
    target_format: str | None = None,
) -> DataFrame:
    """Score embedded lines per vendor, flag those above the percentile threshold, and save the scored table.

    Lines without a vendor are excluded. A line with an invalid vector ('bad_vector'), or its vendor's only valid
    line ('too_few'), is retained with null scores and is not flagged. The saved table preserves all input columns;
    score columns whose names collide with them are prefixed with `score_`.
    """
    input_table = open_input_table(
        spark, data_dir, "embedded_orders", source, source_format
    )
    detector = Detector(group, vector, dimensions, percentile=percentile)
    scored = score_table(
        input_table, open_output_table(spark, target, "scored", target_format), detector
    )
    score_cols = (
        F.col(resolve_score_column(scored, name)).alias(name)
        for name in ("status", "is_anomaly", ERROR, "pca1", "pca2")
    )
    return scored.select("line_id", group, product, *score_cols)


def pca_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid line onto its vendor's two principal components, normalizing signs for reproducible plots.

    On each axis, the vendor's first nonzero coordinate is positive. Single-line vendors get null coordinates.
    """
    return compute_sign_normalized_coordinates(load(spark, data_dir, "embedded_orders"))


def score_by_cost_centre(
    spark: SparkSession, data_dir: str, percentile: float = 99.9
) -> DataFrame:
    """Score valid lines per cost centre to find purchases that are anomalous for that cost centre."""
    detector = Detector(group="cost_centre", percentile=percentile)
    scored = score(load(spark, data_dir, "embedded_orders"), detector, ["line_id"])
    return scored.where(F.col("status") != "bad_vector").select(
        "line_id", "cost_centre", ERROR, "is_anomaly"
    )


def score_small_vendors_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid lines of small vendors against a single pooled model and threshold.

    A vendor is small if it has at most three distinct vectors, too few for its own model to flag any line.
    """
    lines = load(spark, data_dir, "embedded_orders").select(
        "line_id", "vendor_name", VECTOR_COLUMN
    )
    small_vendors = checkpoint(
        coverage(lines).where(F.col("coverage") != "scorable").select("vendor_name")
    )
    pooled_lines, _ = split_by_key(lines, small_vendors, "vendor_name")
    pooled_lines = checkpoint(
        pooled_lines.where(BY_VENDOR.can_fit()).withColumn(
            "pool", F.lit("small vendors")
        )
    )
    scored = score(pooled_lines, Detector(group="pool"), ["line_id", "vendor_name"])
    return scored.select("line_id", "vendor_name", ERROR, "is_anomaly")


def score_new_orders(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    embedder: Embedder | None = None,
    dimensions: int = BY_VENDOR.dimensions,
) -> DataFrame:
    """Score each new purchase line against its vendor's saved model and threshold, without refitting.

    If the `models` table does not exist, it is created by fitting on embedded_orders. Lines that cannot be scored
    get the status 'no_vector' or 'no_model' and are not flagged.
    """
    table = open_output_table(spark, models, "models")
    detector = Detector(dimensions=dimensions)
    saved_models = table.read_or_create(
        lambda: fit_alert_models(load_embedded(spark, data_dir, dimensions), detector)
    )
    orders = load(spark, data_dir, "purchase_orders").select(
        "line_id", "vendor_name", "psg_description"
    )
    embedder = embedder or LoggedEmbedder(
        load(spark, data_dir, "embedding_replies"), dimensions
    )
    return score_new_lines(checkpoint(orders.distinct()), saved_models, embedder).drop(
        "psg_description"
    )


def approx_pca_scores(
    spark: SparkSession, data_dir: str, dimensions: int = BY_VENDOR.dimensions
) -> DataFrame:
    """Score and flag lines using randomized PCA, which trades some accuracy for speed on high-dimensional vectors.

    The solver is seeded, so the flags are reproducible. Only lines that can be scored are returned.
    """
    detector = Detector(dimensions=dimensions, solver=pca.randomized_solver)
    scored = score(load_embedded(spark, data_dir, dimensions), detector, ["line_id"])
    return scored.where(F.isnotnull(ERROR)).select(
        "line_id", "vendor_name", ERROR, "is_anomaly", "pca1", "pca2"
    )


def trimmed_refit_scores(
    spark: SparkSession, data_dir: str, passes: int = 3
) -> DataFrame:
    """Iteratively refit each vendor's model without its flagged lines to detect the anomalies they masked.

    Return each scored line with the pass that flagged it, if any, and its error in the last pass that included it.
    """
    return compute_trimmed_scores(load(spark, data_dir, "embedded_orders"), passes)

"""Fit one model per group and score new lines against saved models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.vectors import exceeds_threshold, fingerprint, is_valid_vector
from oddspend.models.embedders import Embedder
from oddspend.operators import pca
from oddspend.operators.detector import BY_VENDOR, MODEL_SCHEMA, Detector
from oddspend.operators.embedding import EMBEDDING_INPUT_COLUMNS, embed
from oddspend.operators.incremental import KeyFilter
from oddspend.operators.ordering import compute_exact_quantiles
from oddspend.operators.shards import Shards, salted_join
from oddspend.operators.vector_groups import (
    GroupModels,
    VectorGroups,
    annotate_with_models,
)
from oddspend.sources.schemas import ERROR
from oddspend.sources.scratch import checkpoint


def fit_models(lines: DataFrame, detector: Detector = BY_VENDOR) -> DataFrame:
    """Fit a model for each group with at least two usable lines.

    Returns the group key, line_count, means, deviations, variances and components.
    """
    models = VectorGroups(lines, detector).summarise(
        lambda moments: (moments.size, *detector.fit(moments)),
        f"line_count bigint, {MODEL_SCHEMA}",
    )
    return models.where(F.col("line_count") > 1)


def coverage(lines: DataFrame, detector: Detector = BY_VENDOR) -> DataFrame:
    """Report whether each group has enough data for any of its lines to be flagged.

    Returns the group key, line_count, usable_lines, distinct_vectors and a `coverage` status.
    """
    vector_fingerprint = F.when(
        is_valid_vector(detector.vector, detector.dimensions),
        fingerprint(detector.vector),
    )
    counts = (
        lines.where(F.isnotnull(detector.group))
        .groupBy(detector.group, vector_fingerprint.alias("identity"))
        .count()
        .groupBy(detector.group)
        .agg(
            F.sum("count").alias("line_count"),
            F.sum(F.nvl2("identity", "count", F.lit(0))).alias("usable_lines"),
            F.count("identity").alias("distinct_vectors"),
        )
    )
    return counts.withColumn(
        "coverage",
        F.when(F.col("usable_lines") == 0, "no_vectors")
        .when(F.col("usable_lines") == 1, "single_line")
        .when(F.col("distinct_vectors") < detector.fewest_vectors, "exact_fit")
        .otherwise("scorable"),
    )


def fit_alert_models(lines: DataFrame, detector: Detector = BY_VENDOR) -> DataFrame:
    """Fit a model and `threshold` for each scorable group, for use with `apply_models`."""

    def calibrate(vectors: np.ndarray) -> tuple:
        model = detector.fit(pca.compute_moments(vectors))
        _, errors = model.project(vectors)
        # Adding zero normalises -0.0 to 0.0, so equal vectors have identical bytes.
        return (
            *model,
            pca.quantiles(errors, detector.level),
            len({vector.tobytes() for vector in vectors + 0.0}),
        )

    groups = VectorGroups(lines, detector)
    models = groups.summarise_whole(
        calibrate, f"{MODEL_SCHEMA}, threshold double, distinct_vectors bigint"
    )
    if groups.any_oversized:
        models = models.unionByName(_calibrate_oversized(groups))
    return models.where(F.col("distinct_vectors") >= detector.fewest_vectors)


def apply_models(
    lines: DataFrame,
    models: DataFrame,
    passthrough_columns: Sequence[str],
    detector: Detector = BY_VENDOR,
    shards: Shards | None = None,
) -> DataFrame:
    """Score each line independently against its group's saved model, without refitting.

    Adds status ('scored', 'no_vector' or 'no_model'), reconstruction_error, threshold and is_anomaly.
    If `lines` is expensive to compute, pass `shards` built from its source to avoid evaluating it twice.
    """

    def score_vectors(vectors: np.ndarray, model: pca.Model, threshold: float) -> tuple:
        _, errors = model.project(vectors)
        return errors, np.full(len(errors), threshold)

    scored = annotate_with_models(
        lines.withColumn(
            "has_vector", is_valid_vector(detector.vector, detector.dimensions)
        ),
        GroupModels(
            models.select(detector.group, *pca.Model._fields, "threshold"),
            models.count(),
            detector,
        ),
        shards or Shards(lines, [detector.group]),
        [*passthrough_columns, "has_vector"],
        score_vectors,
        f"{ERROR} double, threshold double",
    )
    status = (
        F.when(~F.col("has_vector"), "no_vector")
        .when(F.isnull(ERROR), "no_model")
        .otherwise("scored")
    )
    is_anomaly = exceeds_threshold(F.col(ERROR), F.col("threshold"))
    return scored.select(
        *passthrough_columns,
        status.alias("status"),
        ERROR,
        "threshold",
        is_anomaly.alias("is_anomaly"),
    )


def score_new_lines(
    lines: DataFrame, models: DataFrame, embedder: Embedder
) -> DataFrame:
    """Score materialised lines that have no embedding yet, using `apply_models` by vendor.

    Each distinct embedding input is embedded and scored once, so vectors are never joined onto the lines.
    """
    distinct_inputs = checkpoint(
        lines.select(EMBEDDING_INPUT_COLUMNS).dropna().distinct()
    )
    shards = Shards(distinct_inputs, ["vendor_name"])
    candidate_models = KeyFilter(
        distinct_inputs, ["vendor_name"], shards.row_count
    ).possible_matches(models)
    detector = Detector(dimensions=embedder.dimensions)
    scored = apply_models(
        embed(distinct_inputs, embedder),
        candidate_models,
        EMBEDDING_INPUT_COLUMNS,
        detector,
        shards,
    )
    return salted_join(lines, scored, EMBEDDING_INPUT_COLUMNS, "left").fillna(
        {"status": "no_vector", "is_anomaly": False}
    )


def _calibrate_oversized(groups: VectorGroups) -> DataFrame:
    """Compute the model, threshold and distinct_vectors for each oversized group."""
    detector = groups.detector
    group_column = detector.group
    models = checkpoint(groups.fit_oversized())

    def compute_errors(vectors: np.ndarray, model: pca.Model) -> tuple:
        return model.project(vectors)[1:]

    errors = groups.annotate_oversized(
        [group_column], compute_errors, f"{ERROR} double", models
    )
    thresholds = compute_exact_quantiles(
        errors, [group_column], ERROR, [detector.level]
    )
    thresholds = thresholds.select(
        group_column, F.col("quantiles")[0].alias("threshold")
    )
    distinct_counts = coverage(groups.oversized_lines(), detector).select(
        group_column, "distinct_vectors"
    )
    return models.join(thresholds, group_column).join(distinct_counts, group_column)

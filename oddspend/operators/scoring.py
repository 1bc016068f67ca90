"""Anomaly scoring of lines by per-group PCA reconstruction error."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.vectors import DIMENSIONS, exceeds_threshold, snap_to_zero
from oddspend.operators import pca
from oddspend.operators.detector import BY_VENDOR, Detector
from oddspend.operators.ordering import compute_exact_quantiles
from oddspend.operators.shards import salted_join
from oddspend.operators.vector_groups import VectorGroups
from oddspend.session import can_broadcast
from oddspend.sources.schemas import (
    ERROR,
    find_added_column_name,
    make_unique_column_name,
)
from oddspend.sources.scratch import checkpoint, checkpoint_to_parquet

# Coordinates this close to zero are too noisy to determine the sign of a component.
_ORIGIN_TOLERANCE = 1e-6

_SCORE_PREFIX = "score_"


def score(
    lines: DataFrame, detector: Detector = BY_VENDOR, keep: Sequence[str] | None = None
) -> DataFrame:
    """Score lines with a non-null group key, retaining the group column and the `keep` columns (default: all).

    Added columns:
      status                'scored', 'bad_vector', or 'too_few' if there is nothing to compare the line with
      is_anomaly            whether the error exceeds the group's threshold; false unless scored
      reconstruction_error  mean squared residual of the line's z-scores; null unless scored
      pca1, pca2, ...       principal component coordinates; null unless scored
      threshold             the group's error at the configured percentile
      scored_lines          the number of scored lines in the group
      group_flagged         whether any line in the group is an anomaly

    The last three are denormalized onto every line so that reports avoid a join on the skewed vendor key.
    If a name collides with a retained column, the new column is prefixed with `score_`. Existing scores are
    replaced.
    """
    keep = drop_score_columns(lines, detector).columns if keep is None else keep
    detector = detector.spelled_as(keep)
    keep = list(dict.fromkeys([*keep, detector.group]))
    reserved = {*_score_columns(detector), "coordinates", "quantiles", "fitted_lines"}
    aliases = {
        name: f"_own_{name}" if name.lower() in reserved else name
        for name in (*keep, detector.vector)
    }
    detector = replace(
        detector, group=aliases[detector.group], vector=aliases[detector.vector]
    )
    lines = lines.select(*aliases).toDF(*aliases.values())
    errors_df = compute_reconstruction_errors(
        lines, detector, [aliases[name] for name in keep], [detector.level, 1.0]
    )

    threshold = F.col("quantiles")[0]
    max_error = F.col("quantiles")[1]
    is_scorable = (F.col("fitted_lines") > 1) & F.lit(detector.dimensions > 1)
    score_exprs = {
        "status": F.when(F.isnull(ERROR), "bad_vector")
        .when(is_scorable, "scored")
        .otherwise("too_few"),
        "is_anomaly": exceeds_threshold(F.col(ERROR), threshold),
        ERROR: F.when(is_scorable, F.col(ERROR)),
        **{
            name: F.when(is_scorable, F.col("coordinates")[i])
            for i, name in enumerate(_component_columns(detector))
        },
        "threshold": F.when(is_scorable, threshold),
        "scored_lines": F.when(is_scorable, F.col("fitted_lines")).otherwise(0),
        "group_flagged": exceeds_threshold(max_error, threshold),
    }
    return errors_df.select(
        *(F.col(aliases[name]).alias(name) for name in keep),
        *(
            expr.alias(make_unique_column_name(name, _SCORE_PREFIX, keep))
            for name, expr in score_exprs.items()
        ),
    )


def resolve_score_column(scored_df: DataFrame, name: str) -> str:
    """Return the actual, possibly prefixed, name of the score column `name`."""
    return find_added_column_name(name, _SCORE_PREFIX, scored_df.columns) or name


def drop_score_columns(lines: DataFrame, detector: Detector = BY_VENDOR) -> DataFrame:
    """Drop the columns added by `score`. If any is missing, treat the input as unscored and return it unchanged."""
    added_cols = [
        find_added_column_name(name, _SCORE_PREFIX, lines.columns)
        for name in _score_columns(detector)
    ]
    return lines.drop(*added_cols) if all(added_cols) else lines


def compute_reconstruction_errors(
    lines: DataFrame,
    detector: Detector,
    keep: Sequence[str],
    levels: Sequence[float] = (),
) -> DataFrame:
    """Return the `keep` columns, `coordinates` and `reconstruction_error` for lines with a non-null group key.

    Both new columns are null for invalid vectors and zero for single-line groups. If quantile `levels`
    (0 to 1) are given, also add the group's exact error `quantiles` and `fitted_lines` count to each line.
    """
    groups = VectorGroups(lines, detector)
    keep = list(dict.fromkeys([*keep, detector.group]))
    line_schema = f"coordinates array<double>, {ERROR} double"
    group_schema = "quantiles array<double>, fitted_lines bigint" if levels else ""

    def fit_and_project(vectors: np.ndarray) -> tuple:
        coordinates, errors = detector.fit(pca.compute_moments(vectors)).project(
            vectors
        )
        return (
            (coordinates, errors, pca.quantiles(errors, levels), len(errors))
            if levels
            else (coordinates, errors)
        )

    single_task_df = groups.annotate_whole(
        keep, fit_and_project, line_schema, group_schema
    )
    if not groups.any_oversized:
        return single_task_df

    def project_oversized(
        columns: Sequence[str], models: DataFrame | None = None
    ) -> DataFrame:
        return groups.annotate_oversized(
            columns, lambda vectors, model: model.project(vectors), line_schema, models
        )

    if not levels:
        return single_task_df.unionByName(project_oversized(keep))
    if detector.vector in keep and detector.dimensions > DIMENSIONS:
        # Project twice with the same checkpointed models to avoid materializing the high-dimensional vectors.
        models = checkpoint_to_parquet(groups.fit_oversized(), "models")
        projected_df = project_oversized(keep, models)
        errors_df = checkpoint_to_parquet(
            project_oversized([detector.group], models), "errors"
        )
    else:
        projected_df = errors_df = checkpoint_to_parquet(
            project_oversized(keep), "errors"
        )
    return single_task_df.unionByName(
        _add_error_quantiles(projected_df, errors_df, groups, levels)
    )


def standardize(
    lines: DataFrame, keep: Sequence[str], detector: Detector = BY_VENDOR
) -> DataFrame:
    """Compute per-group `z_scores` and their squared norm (`squared_length`) for lines with a valid vector."""
    groups = VectorGroups(lines, detector)
    line_schema = "z_scores array<double>, squared_length double"

    def scale(vectors: np.ndarray, scaler: pca.Model | pca.Moments) -> tuple:
        z_scores = pca.snapped(pca.z_scores(vectors, scaler.means, scaler.deviations))
        return z_scores, np.einsum("nd,nd->n", z_scores, z_scores)

    result = groups.annotate_whole(
        keep, lambda vectors: scale(vectors, pca.compute_moments(vectors)), line_schema
    )
    if groups.any_oversized:
        result = result.unionByName(groups.annotate_oversized(keep, scale, line_schema))
    return result.where(F.isnotnull("squared_length"))


def compute_sign_normalized_coordinates(
    lines: DataFrame, detector: Detector = BY_VENDOR
) -> DataFrame:
    """Return PCA coordinates for valid lines, with signs independent of the solver and of later lines.

    Each axis is oriented so that the group's first nonzero coordinate, ordered by line_id, is positive.
    """
    group_col = detector.group
    axes = _component_columns(detector)
    coords_df = checkpoint(
        score(lines, detector, ["line_id"])
        .where(F.col("status") != "bad_vector")
        .select(
            "line_id",
            group_col,
            *(
                snap_to_zero(F.col(axis), _ORIGIN_TOLERANCE).alias(axis)
                for axis in axes
            ),
        )
    )
    anchors = coords_df.groupBy(group_col).agg(
        *(
            F.min_by(axis, F.when(F.col(axis) != 0, F.col("line_id"))).alias(
                f"{axis}_anchor"
            )
            for axis in axes
        )
    )
    normalized = {
        axis: F.when(F.col(f"{axis}_anchor") < 0, 0 - F.col(axis)).otherwise(
            F.col(axis)
        )
        for axis in axes
    }
    return (
        salted_join(coords_df, anchors, [group_col])
        .withColumns(normalized)
        .select(coords_df.columns)
    )


def _add_error_quantiles(
    lines: DataFrame,
    errors_df: DataFrame,
    groups: VectorGroups,
    levels: Sequence[float],
) -> DataFrame:
    """Add `quantiles` and `fitted_lines` to the lines of oversized groups, using their checkpointed errors."""
    group_col = groups.detector.group
    quantiles_df = compute_exact_quantiles(
        errors_df, [group_col], ERROR, levels
    ).withColumnRenamed("count", "fitted_lines")
    # A group's quantiles take less space than its model, so the model size is an upper bound for the broadcast.
    if can_broadcast(
        errors_df.sparkSession,
        groups.shards.oversized_keys * groups.detector.model_bytes,
    ):
        return lines.join(F.broadcast(checkpoint(quantiles_df)), group_col, "left")
    return groups.shards.join(lines, quantiles_df, "left")


def _score_columns(detector: Detector) -> list[str]:
    return [
        "status",
        "is_anomaly",
        ERROR,
        *_component_columns(detector),
        "threshold",
        "scored_lines",
        "group_flagged",
    ]


def _component_columns(detector: Detector) -> list[str]:
    return [f"pca{number}" for number in range(1, detector.components + 1)]

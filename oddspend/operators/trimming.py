"""Iterative outlier trimming: rescore without previously flagged lines so strong anomalies do not mask others."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.operators.detector import BY_VENDOR, Detector
from oddspend.operators.scoring import score
from oddspend.operators.vector_groups import VectorGroups
from oddspend.sources.schemas import ERROR
from oddspend.sources.scratch import checkpoint_to_parquet


def compute_trimmed_scores(
    lines: DataFrame, max_passes: int = 3, detector: Detector = BY_VENDOR
) -> DataFrame:
    """Return each scored line with the pass that flagged it (`flagged_round`, or null) and its last computed error."""
    groups = VectorGroups(lines, detector)
    single_task_df = _trim_single_task_groups(groups, max_passes)
    return (
        reduce(
            DataFrame.unionByName,
            _trim_oversized_groups(groups, max_passes),
            single_task_df,
        )
        if groups.any_oversized
        else single_task_df
    )


def _trim_single_task_groups(groups: VectorGroups, max_passes: int) -> DataFrame:
    """Run all passes in memory, after one shuffle, for groups that fit in a single task."""
    detector = groups.detector
    keep = ["line_id", detector.group]

    def run_passes(vectors: np.ndarray) -> tuple:
        flagged_round = np.zeros(len(vectors), dtype=int)
        errors = np.zeros(len(vectors))
        for pass_number in range(1, max_passes + 1):
            remaining_idx = np.flatnonzero(flagged_round == 0)
            errors[remaining_idx], is_anomaly = detector.flag(vectors[remaining_idx])
            flagged_round[remaining_idx[is_anomaly]] = pass_number
            if not is_anomaly.any():
                break
        return flagged_round, errors, len(vectors)

    return (
        groups.annotate_whole(
            keep,
            run_passes,
            f"flagged_round int, {ERROR} double",
            "fitted_lines bigint",
        )
        .where(F.isnotnull(ERROR) & (F.col("fitted_lines") > 1))
        .select(*keep, F.nullifzero("flagged_round").alias("flagged_round"), ERROR)
    )


def _trim_oversized_groups(
    groups: VectorGroups, max_passes: int
) -> Iterator[DataFrame]:
    """Yield each pass's finalized lines: anomalies, groups with no new anomalies, and all lines in the last pass."""
    detector = groups.detector
    keep = ["line_id", detector.group]
    remaining_df = groups.oversized_lines()
    for pass_number in range(1, max_passes + 1):
        is_last = pass_number == max_passes
        scored_df = score(
            remaining_df, detector, keep if is_last else [*keep, detector.vector]
        )
        if pass_number == 1:
            scored_df = scored_df.where(F.col("status") == "scored")
        if not is_last:
            scored_df = checkpoint_to_parquet(scored_df, "trimmed")
            needs_rescoring = F.col("group_flagged") & ~F.col("is_anomaly")
            remaining_df = scored_df.where(needs_rescoring)
            scored_df = scored_df.where(~needs_rescoring)
        flagged_round = F.when(F.col("is_anomaly"), pass_number)
        yield scored_df.select(
            *keep,
            flagged_round.alias("flagged_round"),
            F.zeroifnull(ERROR).alias(ERROR),
        )

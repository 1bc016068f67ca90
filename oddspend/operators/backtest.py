"""Expanding-window backtesting: score each line with a model fitted only on its group's earlier periods."""

from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.vectors import TOLERANCE
from oddspend.operators import pca
from oddspend.operators.arrays import extended_schema, to_matrix
from oddspend.operators.detector import BY_VENDOR, Detector
from oddspend.operators.group_models import apply_models, fit_alert_models
from oddspend.operators.grouped import group_boundaries, rebatch_by_group
from oddspend.operators.shards import Shards
from oddspend.operators.vector_groups import VectorGroups
from oddspend.sources.scratch import checkpoint, checkpoint_to_parquet


def backtest_anomaly_flags(
    lines: DataFrame, period: str, detector: Detector = BY_VENDOR
) -> DataFrame:
    """Return line_id, group, period and `is_anomaly` for each materialised line with a group, period and valid vector.

    The model and threshold are fitted on the group's lines from all earlier periods. The flag is null if that history
    has too few distinct vectors to detect an outlier.
    """
    valid_lines = lines.where(detector.can_fit() & F.isnotnull(period))
    valid_lines = valid_lines.select("line_id", detector.group, period, detector.vector)
    shards = VectorGroups(lines, detector).shards
    flags = _backtest_regular_groups(shards.whole(valid_lines), period, detector)
    if shards.oversized_keys:
        flags = flags.unionByName(
            _backtest_oversized_groups(
                shards.oversized(valid_lines), shards, period, detector
            )
        )
    return flags


def _backtest_regular_groups(
    lines: DataFrame, period: str, detector: Detector
) -> DataFrame:
    """Backtest in one shuffle, processing each group's periods in order and merging each into the running moments."""
    output_columns = ["line_id", detector.group, period]

    def backtest_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = to_matrix(batch[detector.vector], detector.dimensions)
        flags, is_scored = np.zeros((2, len(batch)), bool)
        for group_start, group_stop in pairwise(
            group_boundaries(batch[detector.group])
        ):
            running_moments, distinct_vectors = None, set()
            for start, stop in pairwise(
                group_start + group_boundaries(batch[period][group_start:group_stop])
            ):
                if len(distinct_vectors) >= detector.fewest_vectors:
                    model = detector.fit(running_moments)
                    training_errors, errors = np.split(
                        model.project(vectors[group_start:stop])[1],
                        [start - group_start],
                    )
                    flags[start:stop] = (
                        errors - pca.quantiles(training_errors, detector.level)
                        > TOLERANCE
                    )
                    is_scored[start:stop] = True
                else:
                    # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
                    distinct_vectors.update(
                        vector.tobytes() for vector in vectors[start:stop] + 0.0
                    )
                moments = pca.compute_moments(vectors[start:stop])
                running_moments = (
                    moments
                    if running_moments is None
                    else pca.merge_moments(running_moments, moments)
                )
        return batch.select(output_columns).append_column(
            "is_anomaly", pa.array(flags, mask=~is_scored)
        )

    sorted_lines = lines.repartition(detector.group).sortWithinPartitions(
        detector.group, period
    )
    schema = extended_schema(lines, output_columns, "is_anomaly boolean")
    return sorted_lines.mapInArrow(
        lambda batches: map(backtest_batch, rebatch_by_group(batches, detector.group)),
        schema,
    )


def _backtest_oversized_groups(
    lines: DataFrame, shards: Shards, period: str, detector: Detector
) -> DataFrame:
    """Backtest with one training group per (group, period), exploding lines into all later periods as they are read."""
    group = detector.group
    periods = lines.groupBy(group).agg(F.collect_set(period).alias("periods"))
    lines = checkpoint_to_parquet(shards.join(lines, periods), "large-groups")

    history_detector = replace(detector, group="history")
    later_period = F.explode(
        F.filter("periods", lambda other: other > F.col(period))
    ).alias(period)
    history_key = F.to_json(F.struct(group, period)).alias("history")
    training_rows = lines.select(group, later_period, detector.vector).select(
        history_key, detector.vector
    )
    models = checkpoint(fit_alert_models(training_rows, history_detector))
    scored = apply_models(
        lines.select("*", history_key),
        models,
        ["line_id", group, period],
        history_detector,
    )
    flag = F.when(F.col("status") == "scored", F.col("is_anomaly"))
    return scored.select("line_id", group, period, flag.alias("is_anomaly"))

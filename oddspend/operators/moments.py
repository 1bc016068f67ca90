"""Distributed aggregation of moments for vector groups that are too large for a single task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.operators import pca
from oddspend.operators.arrays import (
    arrow_schema,
    extended_schema,
    to_batches,
    to_matrix,
)
from oddspend.operators.detector import Detector
from oddspend.operators.grouped import Batches, colocate_by_key, group_boundaries
from oddspend.session import MAX_BROADCAST_BYTES, get_size_limit

# Maps a group's moments to the values of its output row.
MomentsSummarizer = Callable[[pca.Moments], Sequence]

# (group key, moments) pairs. The moments may cover only part of the group.
KeyedMoments = Iterator[tuple[object, pca.Moments]]

_MOMENTS_SCHEMA = "size bigint, means array<double>, deviations array<double>, factor array<array<double>>"

# Partial moments are merged in two stages, so the final stage receives at most this many per group.
_MERGE_FAN_IN = 512


def max_groups_per_task(spark: SparkSession, detector: Detector) -> int:
    """Return the maximum number of groups whose moments a task holds in memory at once."""
    return max(
        1, get_size_limit(spark, MAX_BROADCAST_BYTES) // (16 * detector.dimensions**2)
    )


def aggregate_moments(
    lines: DataFrame, detector: Detector, summarizer: MomentsSummarizer, schema: str
) -> DataFrame:
    """Aggregate lines with valid vectors into one row per group: the key, then `summarizer(moments)` as `schema`.

    Input lines are not shuffled; each task emits one matrix per group. This works best when the input has at
    most `max_groups_per_task` groups or is sorted by group. Other inputs give the same result but shuffle
    more matrices.
    """
    group_column = detector.group
    partials = _merge_partition_moments(
        lines.select(group_column, detector.vector),
        detector,
        _compute_batch_moments,
        pca.compact,
        _MOMENTS_SCHEMA,
    )
    salted = colocate_by_key(
        partials.withColumn("branch", F.spark_partition_id() % _MERGE_FAN_IN),
        group_column,
        "branch",
    )
    merged = _merge_partition_moments(
        salted, detector, _deserialize_moments, pca.compact, _MOMENTS_SCHEMA
    )
    return _merge_partition_moments(
        colocate_by_key(merged, group_column),
        detector,
        _deserialize_moments,
        summarizer,
        schema,
    )


def iter_vectors_by_group(batch: pa.RecordBatch, detector: Detector) -> Iterator[tuple]:
    """Yield (key, vector matrix) for each run of lines with the same group key. All vectors must be valid."""
    keys = batch[detector.group]
    vectors = to_matrix(batch[detector.vector], detector.dimensions)
    for start, stop in pairwise(group_boundaries(keys).tolist()):
        yield keys[start].as_py(), vectors[start:stop]


def _merge_partition_moments(
    df: DataFrame,
    detector: Detector,
    read_moments: Callable,
    summarizer: MomentsSummarizer,
    schema: str,
) -> DataFrame:
    """Merge the output of `read_moments` by key within each partition and apply `summarizer` to each result."""
    output_schema = extended_schema(df, [detector.group], schema)
    output_arrow_schema = arrow_schema(output_schema)
    max_groups = max_groups_per_task(df.sparkSession, detector)

    def merge_partition(batches: Batches) -> Batches:
        partials = (
            partial for batch in batches for partial in read_moments(batch, detector)
        )
        return to_batches(
            (
                (key, *summarizer(moments))
                for key, moments in _merge_by_key(partials, max_groups)
            ),
            output_arrow_schema,
        )

    return df.mapInArrow(merge_partition, output_schema)


def _merge_by_key(partials: Iterable[tuple], max_groups: int) -> KeyedMoments:
    """Merge partial moments by key, buffering at most `max_groups` keys.

    A full buffer is flushed only on a new key, so consecutive partials with the same key are always merged.
    """
    buffer = {}
    for key, moments in partials:
        if key not in buffer and len(buffer) == max_groups:
            yield from buffer.items()
            buffer = {}
        buffer[key] = (
            pca.merge_moments(buffer[key], moments)
            if key in buffer
            else pca.compact(moments)
        )
    yield from buffer.items()


def _compute_batch_moments(batch: pa.RecordBatch, detector: Detector) -> KeyedMoments:
    for key, vectors in iter_vectors_by_group(batch.sort_by(detector.group), detector):
        yield key, pca.compute_moments(vectors)


def _deserialize_moments(batch: pa.RecordBatch, detector: Detector) -> KeyedMoments:
    dimensions = detector.dimensions
    means = to_matrix(batch["means"], dimensions)
    deviations = to_matrix(batch["deviations"], dimensions)
    factors = (to_matrix(factor.values, dimensions) for factor in batch["factor"])
    moments = map(pca.Moments, batch["size"].to_pylist(), means, deviations, factors)
    return zip(batch[detector.group].to_pylist(), moments)

"""Per-group vector operations for groups of any size.

A group that fits in a single task is shuffled once and processed there. An oversized group stays distributed:
tasks compute partial moments, a model is fitted from the merged moments, and the model is joined back to the lines.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.vectors import DIMENSIONS, is_valid_vector
from oddspend.operators import pca
from oddspend.operators.arrays import (
    arrow_schema,
    extended_schema,
    scatter_with_nulls,
    to_batches,
    to_matrix,
)
from oddspend.operators.detector import MODEL_SCHEMA, Detector
from oddspend.operators.grouped import (
    Batches,
    colocate_by_key,
    group_boundaries,
    map_with_lookup,
    rebatch_by_group,
)
from oddspend.operators.moments import (
    MomentsSummarizer,
    aggregate_moments,
    max_groups_per_task,
    iter_vectors_by_group,
)
from oddspend.operators.shards import Shards
from oddspend.session import MAX_GROUP_ROWS, get_size_limit

# Maps all of a group's vectors to one value, or one array of values, per output column.
GroupFunction = Callable[[np.ndarray], Sequence]

# Maps a batch of a group's vectors, its model and any extra model columns to one array per output column.
ModelFunction = Callable[..., Sequence[np.ndarray]]

_USABLE_COLUMN = "_usable"


@dataclass(frozen=True)
class GroupModels:
    """Fitted models: at most `count` rows with a group key, the `MODEL_SCHEMA` columns and any extra numeric columns."""

    rows: DataFrame
    count: int
    detector: Detector


class VectorGroups:
    """Lines with a non-null group key, split into single-task and oversized groups.

    The input is scanned more than once, so it should come from a table or a checkpoint.
    """

    def __init__(self, lines: DataFrame, detector: Detector):
        self.detector = detector
        self.lines = lines.where(F.isnotnull(detector.group))
        # The row limit assumes 64 dimensions; scale it down for larger vectors to keep the same memory budget.
        max_rows = (
            get_size_limit(lines.sparkSession, MAX_GROUP_ROWS)
            * DIMENSIONS
            // max(detector.dimensions, DIMENSIONS)
        )
        self.shards = Shards(self.lines, [detector.group], max(max_rows, 1))

    @property
    def any_oversized(self) -> bool:
        """Whether any group is too large for a single task."""
        return self.shards.oversized_keys > 0

    def oversized_lines(self) -> DataFrame:
        """Return the lines of groups that are too large for a single task."""
        return self.shards.oversized(self.lines)

    def summarise(self, summarizer: MomentsSummarizer, schema: str) -> DataFrame:
        """Return one row per group with a valid vector: its key, then `summarizer(moments)` typed by `schema`."""
        result = self.summarise_whole(
            lambda vectors: summarizer(pca.compute_moments(vectors)), schema
        )
        return (
            result.unionByName(self._summarise_oversized(summarizer, schema))
            if self.any_oversized
            else result
        )

    def summarise_whole(self, func: GroupFunction, schema: str) -> DataFrame:
        """Aggregate like `summarise`, but only single-task groups, passing their vectors to `func`."""
        detector = self.detector
        output_schema = extended_schema(self.lines, [detector.group], schema)
        arrow_fields = arrow_schema(output_schema)

        def aggregate_batches(batches: Batches) -> Batches:
            for batch in rebatch_by_group(batches, detector.group):
                rows = (
                    (key, *func(vectors))
                    for key, vectors in iter_vectors_by_group(batch, detector)
                )
                yield from to_batches(rows, arrow_fields)

        return colocate_by_key(
            self.shards.whole(self._usable_vectors()), detector.group
        ).mapInArrow(aggregate_batches, output_schema)

    def annotate_whole(
        self,
        keep: Sequence[str],
        func: GroupFunction,
        line_schema: str,
        group_schema: str = "",
    ) -> DataFrame:
        """Return the `keep` columns and the columns computed by `func` for lines in single-task groups.

        Both schemas are DDL strings. `func` returns the `line_schema` columns, with one value per vector, followed by
        the `group_schema` values. Lines without a valid vector get null for the former but still get the latter.
        """
        group_col = self.detector.group
        annotator = _BatchAnnotator(
            self.lines, self.detector, keep, line_schema, group_schema
        )

        def annotate_batches(batches: Batches) -> Batches:
            for batch in rebatch_by_group(batches, group_col):
                valid_mask = np.asarray(batch[_USABLE_COLUMN])
                yield annotator.annotate(
                    batch,
                    group_boundaries(batch[group_col]),
                    valid_mask,
                    lambda _, vectors: func(vectors),
                )

        return colocate_by_key(
            self.shards.whole(annotator.inputs(self.lines)), group_col
        ).mapInArrow(annotate_batches, annotator.schema)

    def fit_oversized(self) -> DataFrame:
        """Fit each oversized group that has a valid vector, returning its key and model."""
        return self._summarise_oversized(self.detector.fit, MODEL_SCHEMA)

    def annotate_oversized(
        self,
        keep: Sequence[str],
        func: ModelFunction,
        line_schema: str,
        models: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `annotate_with_models` to the oversized groups, fitting them first unless `models` is given."""
        group_models = GroupModels(
            models or self.fit_oversized(), self.shards.oversized_keys, self.detector
        )
        return annotate_with_models(
            self.oversized_lines(), group_models, self.shards, keep, func, line_schema
        )

    def _usable_vectors(self) -> DataFrame:
        return self.lines.where(self.detector.can_fit()).select(
            self.detector.group, self.detector.vector
        )

    def _summarise_oversized(
        self, summarizer: MomentsSummarizer, schema: str
    ) -> DataFrame:
        vectors = self.shards.oversized(self._usable_vectors())
        if self.shards.oversized_keys > max_groups_per_task(
            vectors.sparkSession, self.detector
        ):
            vectors = colocate_by_key(
                self.shards.assign(vectors), self.detector.group, self.shards.name
            )
        return aggregate_moments(vectors, self.detector, summarizer, schema)


def annotate_with_models(
    lines: DataFrame,
    models: GroupModels,
    shards: Shards,
    keep: Sequence[str],
    func: ModelFunction,
    line_schema: str,
) -> DataFrame:
    """Return the `keep` columns and the `line_schema` (DDL) columns that `func` computes using each group's model.

    The new columns are null for lines that lack a valid vector or a model.
    """
    detector = models.detector
    annotator = _BatchAnnotator(lines, detector, keep, line_schema)
    num_dims = detector.dimensions
    num_components = detector.components
    shapes = {
        "means": [num_dims],
        "deviations": [num_dims],
        "variances": [num_components],
        "components": [num_components, num_dims],
    }
    extra_cols = [
        column
        for column in models.rows.columns
        if column not in (detector.group, *shapes)
    ]

    def annotate_batch(
        batch: pa.RecordBatch, model_table: pa.Table, model_indices: np.ndarray
    ) -> pa.RecordBatch:
        params = [
            to_matrix(model_table[name], *shape) for name, shape in shapes.items()
        ]
        extras = [np.asarray(model_table[name]) for name in extra_cols]

        def apply_model(first_row: int, vectors: np.ndarray) -> Sequence:
            idx = model_indices[first_row]
            return func(
                vectors,
                pca.Model(*(param[idx] for param in params)),
                *(extra[idx] for extra in extras),
            )

        valid_mask = np.asarray(batch[_USABLE_COLUMN]) & (model_indices >= 0)
        return annotator.annotate(
            batch, group_boundaries(model_indices), valid_mask, apply_model
        )

    size_bytes = models.count * detector.model_bytes
    return map_with_lookup(
        annotator.inputs(lines),
        models.rows,
        size_bytes,
        shards,
        annotate_batch,
        annotator.schema,
    )


class _BatchAnnotator:
    """Selects the `keep` columns of Arrow batches and appends new columns computed per group."""

    def __init__(
        self,
        lines: DataFrame,
        detector: Detector,
        keep: Sequence[str],
        line_schema: str,
        group_schema: str = "",
    ):
        added_schema = f"{line_schema}, {group_schema}" if group_schema else line_schema
        self.schema = extended_schema(lines, keep, added_schema)
        self._detector, self._keep = detector, keep
        self._fields = arrow_schema(added_schema)
        self._per_line = arrow_schema(line_schema).names

    def inputs(self, lines: DataFrame) -> DataFrame:
        """Select only the required columns, since Spark cannot prune columns through a Python operator."""
        detector = self._detector
        is_valid = is_valid_vector(detector.vector, detector.dimensions).alias(
            _USABLE_COLUMN
        )
        return lines.select(
            *dict.fromkeys([*self._keep, detector.group, detector.vector]), is_valid
        )

    def annotate(
        self,
        batch: pa.RecordBatch,
        offsets: np.ndarray,
        valid_mask: np.ndarray,
        func: Callable,
    ) -> pa.RecordBatch:
        """Append the results of `func(first_row, vectors)` on the valid lines, if any, of each group in `offsets`."""
        vectors = to_matrix(
            batch[self._detector.vector].filter(valid_mask), self._detector.dimensions
        )
        valid_offsets = np.flatnonzero(valid_mask).searchsorted(offsets)
        has_result = np.diff(valid_offsets) > 0
        results = [
            func(offsets[i], vectors[valid_offsets[i] : valid_offsets[i + 1]])
            for i in np.flatnonzero(has_result)
        ]

        annotated = batch.select(self._keep)
        group_indices = np.arange(len(has_result)).repeat(np.diff(offsets))
        for field_idx, field in enumerate(self._fields):
            values = [result[field_idx] for result in results]
            if field.name in self._per_line:
                column = scatter_with_nulls(
                    np.concatenate(values or [[]]), valid_mask, field.type
                )
            else:
                column = scatter_with_nulls(
                    np.array(values), has_result, field.type
                ).take(group_indices)
            annotated = annotated.append_column(field, column)
        return annotated

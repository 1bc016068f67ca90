"""Ordinal quality classifier with shared weights on hashed text features and ordered thresholds between grades."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.llm.frames import labelled_sample, select_with_doc_id
from oddspend.llm.ordinal import (
    SparseRows,
    fit_cumulative_logit,
    select_correlated_features,
)
from oddspend.llm.words import (
    SLICE_BYTES,
    SPLIT_AT_PUNCTUATION,
    map_texts,
    lengths_to_offsets,
    slices_by_text_bytes,
    term_hashes,
    word_hashes,
)
from oddspend.operators.grouped import Batches

# Word shapes preserve case, length and punctuation but not the letters, so they generalise across languages.
_CHAR_SHAPE_BY_BYTE = (
    dict.fromkeys([*string.ascii_lowercase.encode(), *range(128, 256)], ord("a"))
    | dict.fromkeys(string.ascii_uppercase.encode(), ord("A"))
    | dict.fromkeys(string.digits.encode(), ord("9"))
    | dict.fromkeys(string.whitespace.encode(), ord(" "))
)
_CHAR_SHAPE_TABLE = bytes(_CHAR_SHAPE_BY_BYTE.get(code, code) for code in range(256))

_STEM_BYTES = 4

# A style feature found in 1% of the words gets the same value as a word presence feature.
_STYLE_FEATURE_SCALE = 10

_BLOCK_ROWS = 1000


@dataclass(frozen=True)
class QualityModel:
    """Fitted model: ascending `grades`, a threshold for each but the lowest, and shared weights for selected features."""

    grades: list[int]
    thresholds: list[float]
    features: int
    columns: np.ndarray
    weights: np.ndarray


def hashed_features(texts: pa.Array, n_features: int) -> SparseRows:
    """Hash each text into `n_features` columns, with words in the odd columns and style features in the even ones.

    Word features are binary, since a single slur matters regardless of text length. Style features are word stems,
    word shapes and consecutive repeats, each weighted by the square root of its frequency per word.
    """
    row_starts = np.arange(len(texts) + 1) * n_features

    def to_cells(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.repeat(row_starts[:-1], np.diff(offsets)) + 2 * (
            hashes % np.uint64(n_features // 2)
        ).view(np.int64)

    shapes, word_offsets = word_hashes(texts, _CHAR_SHAPE_TABLE)
    words = to_cells(*term_hashes(texts)) + 1
    stems = to_cells(*word_hashes(texts, SPLIT_AT_PUNCTUATION, _STEM_BYTES))
    repeats = words[1:][words[1:] == words[:-1]] // n_features * n_features
    all_cells = np.concatenate([words, stems, to_cells(shapes, word_offsets), repeats])
    cells, counts = np.unique(all_cells, return_counts=True)
    offsets = cells.searchsorted(row_starts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    columns = cells - row_starts[rows]
    frequencies = counts / np.diff(word_offsets)[rows]
    return SparseRows(
        offsets,
        columns,
        np.where(columns & 1, 1, _STYLE_FEATURE_SCALE * np.sqrt(frequencies)),
    )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_features: int = 1 << 20,
    expected_false_positives: float = 10.0,
    l2_penalty: float = 1.0,
    max_rows: int = 12_000,
    max_bytes: int = 32 << 20,
) -> QualityModel:
    """Fit the model to `ratings`, which maps `doc_id` to an integer `grade` (higher is better).

    Trains on a random sample of at most `max_rows` distinct ratings and `max_bytes` of untruncated texts, hashed into
    `n_features` columns. Features correlated with the grades are fitted with the ridge penalty `l2_penalty`. To limit
    overfitting, feature selection drops all but about `expected_false_positives` of the uncorrelated ones.

    Ratings with nulls or an unknown doc_id are ignored, duplicates count once, and conflicting ratings all count.
    With fewer than two distinct grades, the model is constant.
    """
    labels = ratings.select("doc_id", F.col("grade").cast("long").alias("label"))

    def featurise(batches: Batches) -> Batches:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slices_by_text_bytes(batch["text"], SLICE_BYTES)
        ):
            offsets, columns, values = hashed_features(chunk["text"], n_features)
            arrays = [
                pa.ListArray.from_arrays(offsets.astype(np.int32), flat_values)
                for flat_values in (columns.astype(np.int32), values.astype(np.float32))
            ]
            yield pa.record_batch(
                [chunk["order"], chunk["grade"], *arrays],
                ["order", "grade", "columns", "values"],
            )

    sample = (
        labelled_sample(docs, labels, max_rows, max_bytes, balanced=False)
        .toDF("grade", "text")
        .withColumn("order", F.xxhash64("text", "grade"))
        .mapInArrow(
            featurise, "order long, grade long, columns array<int>, values array<float>"
        )
        .toArrow()
        .sort_by("order")
    )
    grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            grades.tolist(), [], n_features, np.empty(0, int), np.empty(0)
        )
    blocks = [_to_sparse_rows(batch) for batch in sample.to_batches(_BLOCK_ROWS)]
    columns = select_correlated_features(
        blocks, levels, n_features, expected_false_positives
    )
    blocks = [block.restricted(columns) for block in blocks]
    weights, thresholds = fit_cumulative_logit(blocks, levels, len(columns), l2_penalty)
    return QualityModel(
        grades.tolist(), thresholds.tolist(), n_features, columns, weights
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.8
) -> DataFrame:
    """Return each document's `expected_grade`, `tail_probability` of `min_grade` or better, and `selected` flag.

    A document is selected if its tail probability is at least `min_probability`. Text that is null or has no words
    has no features, so it is graded by the thresholds alone and never selected. A model trained on no ratings returns
    nulls and selects nothing. Duplicate rows each get a result. Rows with a null doc_id and any extra columns are
    ignored. No shuffle is required.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        rows = hashed_features(texts, model.features)
        return pa.array(
            rows.restricted(model.columns).times(model.weights),
            mask=np.diff(rows.offsets) == 0,
        )

    latent_score = F.coalesce("score", F.lit(0.0))
    tail_probs = [
        F.lit(1.0),
        *(1 / (1 + F.exp(threshold - latent_score)) for threshold in model.thresholds),
    ]
    default = F.lit(0.0 if model.grades else None).cast("double")
    grade_deltas = np.diff(model.grades, prepend=0).tolist()
    expected = sum(
        (delta * prob for delta, prob in zip(grade_deltas, tail_probs)), default
    )
    tail_prob = next(
        (prob for grade, prob in zip(model.grades, tail_probs) if grade >= min_grade),
        default,
    )
    selected = F.isnotnull("score") & F.coalesce(
        tail_prob >= min_probability, F.lit(False)
    )
    return select_with_doc_id(
        docs, map_texts(score_texts, "double").alias("score")
    ).select(
        "doc_id",
        expected.alias("expected_grade"),
        tail_prob.alias("tail_probability"),
        selected.alias("selected"),
    )


def _to_sparse_rows(batch: pa.RecordBatch) -> SparseRows:
    offsets = lengths_to_offsets(batch["columns"].value_lengths().to_numpy())
    return SparseRows(
        offsets,
        batch["columns"].flatten().to_numpy(),
        batch["values"].flatten().to_numpy(),
    )

"""A local approximation of an embedding model, trained on the model's own embeddings.

A text's vector is the L2-normalised sum of its word vectors. All words are fitted the same way, by backfitting:
each iteration distributes a text's residual among its words. The vectors stay in a DataFrame throughout, so the
vocabulary can be any size. Texts are split into task-sized chunks, and a word's vector is shuffled once to each chunk
that contains the word, however often it occurs there. Sorting the texts first co-locates those with a common prefix.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.functions.text import distinct_words
from oddspend.functions.vectors import DIMENSIONS, dot, sum_vector
from oddspend.operators.arrays import extended_schema, to_column, to_matrix
from oddspend.operators.grouped import Batches, rebatch_by_group
from oddspend.operators.ordering import CHUNK_COLUMN, sort_into_chunks
from oddspend.operators.shards import salted_join
from oddspend.sources.schemas import TEXT_COLUMN, VECTOR_COLUMN
from oddspend.sources.scratch import checkpoint

# Any step size below 2 converges. Values near 2 need about half as many iterations as plain averaging.
_STEP_SIZE = 1.8

_WORDS_COLUMN = "_words"


@dataclass
class WordVectorEmbedder:
    """An embedder backed by `table`, with columns word and vector. Save that table to persist the embedder."""

    table: DataFrame
    dimensions: int = DIMENSIONS

    @classmethod
    def train(
        cls,
        embeddings: DataFrame,
        dimensions: int = DIMENSIONS,
        tolerance: float = 0.02,
    ) -> "WordVectorEmbedder":
        """Fit word vectors to materialised, distinct texts, each with a valid, non-zero vector.

        Training stops when an iteration reduces the loss, relative to the targets' squared norm, by less than
        `tolerance`. A word's residual is its share of the targets (`wanted`) minus its share of the current text
        sums (`reached`). Only the latter changes, so iterations never shuffle the text vectors.
        """
        texts = sort_into_chunks(
            embeddings.select(TEXT_COLUMN, VECTOR_COLUMN), [TEXT_COLUMN]
        ).select(CHUNK_COLUMN, _words(), VECTOR_COLUMN)
        words = checkpoint(_wanted(texts, dimensions))
        words = words.withColumn(
            "vector", F.transform("wanted", lambda value: value / F.col("texts"))
        )
        update = F.zip_with(
            "wanted",
            "reached",
            lambda target, predicted: (target - predicted)
            * _STEP_SIZE
            / F.col("texts"),
        )
        updated_vector = F.zip_with(
            "vector", update, lambda value, delta: value + delta
        )
        # Expanded form of mean(|target - sum|^2 / n). Every text has the empty word, so max(texts) is the text count.
        loss_expr = 1 + F.sum(
            dot("vector", "reached") - 2 * dot("vector", "wanted")
        ) / F.max("texts")
        loss = math.inf
        while True:
            words = checkpoint(
                words.join(
                    _aggregate_text_sums_by_word(
                        texts.drop(VECTOR_COLUMN), words, dimensions
                    ),
                    "word",
                )
            )
            previous_loss, (loss,) = loss, words.agg(loss_expr).first()
            if loss is None or previous_loss - loss < tolerance:
                return cls(words.select("word", "vector"), dimensions)
            words = words.withColumn("vector", updated_vector).drop("reached")

    def embed(self, lines: DataFrame) -> DataFrame:
        texts = checkpoint(lines.select(TEXT_COLUMN).dropna().distinct())
        return salted_join(lines, self.embed_distinct(texts), [TEXT_COLUMN], "left")

    def embed_distinct(self, texts: DataFrame) -> DataFrame:
        """Like `embed`, for materialised rows whose texts are distinct and non-null."""
        columns = texts.columns
        dimensions = self.dimensions

        def predict(chunk: pa.Table, word_vectors: pa.Table) -> pa.Table:
            totals = _WordOccurrences(
                chunk[_WORDS_COLUMN], word_vectors["word"]
            ).totals(to_matrix(word_vectors["vector"], dimensions))
            # A text with no known words sums to zero and cannot be normalised, so use a constant vector.
            totals[~totals.any(axis=1)] = 1
            return chunk.select(columns).append_column(
                VECTOR_COLUMN, to_column(_l2_normalise(totals))
            )

        chunks = sort_into_chunks(texts, [TEXT_COLUMN]).select("*", _words())
        chunk_words = (
            chunks.select(CHUNK_COLUMN, F.explode(_WORDS_COLUMN))
            .toDF(CHUNK_COLUMN, "word")
            .distinct()
            .join(self.table, "word")
        )
        schema = extended_schema(texts, columns, f"{VECTOR_COLUMN} array<double>")
        return (
            chunks.groupBy(CHUNK_COLUMN)
            .cogroup(chunk_words.groupBy(CHUNK_COLUMN))
            .applyInArrow(predict, schema)
        )


class _WordOccurrences:
    """A sparse document-term matrix for one chunk of texts and a given vocabulary."""

    def __init__(
        self, words: pa.Array | pa.ChunkedArray, vocabulary: pa.Array | pa.ChunkedArray
    ):
        self.lengths = np.asarray(pc.list_value_length(words).fill_null(0))
        word_idx = np.asarray(
            pc.index_in(pc.list_flatten(words), vocabulary).fill_null(-1), np.intp
        )
        self._text = np.arange(len(words)).repeat(self.lengths)[word_idx >= 0]
        self._word = word_idx[word_idx >= 0]
        self.counts = np.bincount(self._word, minlength=len(vocabulary))

    def totals(self, word_vectors: np.ndarray) -> np.ndarray:
        """Sum the word vectors of each text."""
        return _scatter_add(word_vectors, self._word, self._text, len(self.lengths))

    def shares(self, text_vectors: np.ndarray) -> np.ndarray:
        """Divide each text's vector equally among its words and sum the shares per word."""
        return _scatter_add(
            text_vectors / np.maximum(self.lengths, 1)[:, None],
            self._text,
            self._word,
            len(self.counts),
        )


def _wanted(texts: DataFrame, dimensions: int) -> DataFrame:
    """Aggregate per word the `chunks` and number of `texts` containing it, and its share of their targets (`wanted`)."""

    def compute_target_shares(batches: Batches) -> Batches:
        for batch in batches:
            for chunk_id in pc.unique(batch[CHUNK_COLUMN]):
                chunk = batch.filter(pc.equal(batch[CHUNK_COLUMN], chunk_id))
                words = pc.unique(chunk[_WORDS_COLUMN].flatten())
                occurrences = _WordOccurrences(chunk[_WORDS_COLUMN], words)
                # The sum of n uncorrelated unit vectors has a norm of about sqrt(n).
                targets = (
                    _l2_normalise(to_matrix(chunk[VECTOR_COLUMN], dimensions))
                    * np.sqrt(occurrences.lengths)[:, None]
                )
                columns = [
                    words,
                    pa.repeat(chunk_id, len(words)),
                    occurrences.counts,
                    to_column(occurrences.shares(targets)),
                ]
                yield pa.record_batch(columns, ["word", "chunk", "texts", "share"])

    schema = "word string, chunk bigint, texts bigint, share array<double>"
    by_word = texts.mapInArrow(
        lambda batches: compute_target_shares(rebatch_by_group(batches, CHUNK_COLUMN)),
        schema,
    ).groupBy("word")
    sums = by_word.agg(
        F.collect_set("chunk"), F.sum("texts"), sum_vector("share", dimensions)
    )
    return sums.toDF("word", "chunks", "texts", "wanted")


def _aggregate_text_sums_by_word(
    texts: DataFrame, words: DataFrame, dimensions: int
) -> DataFrame:
    """Return each word's share of its texts' sums under the current word vectors, as `reached`."""

    def compute_shares(chunk: pa.Table, word_vectors: pa.Table) -> pa.Table:
        occurrences = _WordOccurrences(chunk[_WORDS_COLUMN], word_vectors["word"])
        shares = occurrences.shares(
            occurrences.totals(to_matrix(word_vectors["vector"], dimensions))
        )
        return pa.table({"word": word_vectors["word"], "share": to_column(shares)})

    words_by_chunk = words.select(
        F.explode("chunks").alias(CHUNK_COLUMN), "word", "vector"
    ).groupBy(CHUNK_COLUMN)
    partial_sums = (
        texts.groupBy(CHUNK_COLUMN)
        .cogroup(words_by_chunk)
        .applyInArrow(compute_shares, "word string, share array<double>")
    )
    return partial_sums.groupBy("word").agg(
        sum_vector("share", dimensions).alias("reached")
    )


def _words() -> Column:
    """Return a text's distinct words plus the empty word, which acts as an intercept shared by all texts."""
    return F.array_append(distinct_words(TEXT_COLUMN), "").alias(_WORDS_COLUMN)


def _scatter_add(
    vectors: np.ndarray,
    source_idx: np.ndarray,
    target_idx: np.ndarray,
    num_targets: int,
) -> np.ndarray:
    """Add the vector at each source index to the sum at its target index, one dimension at a time to avoid per-pair copies."""
    return np.stack(
        [
            np.bincount(target_idx, values[source_idx], num_targets)
            for values in vectors.T.copy()
        ],
        axis=1,
        dtype=float,
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. Dividing by the maximum absolute value first prevents overflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

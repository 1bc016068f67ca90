"""Text embedders. Each takes a whole DataFrame, so it can be implemented as a join, a model call or an expression."""

import hashlib
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.vectors import DIMENSIONS, is_valid_vector
from oddspend.models.calls import ModelLoader, call_model
from oddspend.operators.arrays import scatter_with_nulls
from oddspend.operators.incremental import KeyFilter
from oddspend.operators.ordering import get_latest_by_key
from oddspend.operators.shards import Shards
from oddspend.sources.schemas import CALL_ORDER, TEXT_COLUMN, VECTOR_COLUMN

EMBEDDING_ERROR = "embedding_error"


class Embedder(Protocol):
    """Interface for converting texts to fixed-length embedding vectors."""

    dimensions: int

    def embed(self, lines: DataFrame) -> DataFrame:
        """Return the materialised input rows with each text's embedding added, or null if unavailable."""


@dataclass
class LoggedEmbedder:
    """Looks up each text's latest valid embedding in a call log with the embedding_replies schema."""

    log: DataFrame
    dimensions: int = DIMENSIONS

    def embed(self, lines: DataFrame) -> DataFrame:
        calls = self.log.select(
            F.col("input_text").alias(TEXT_COLUMN),
            F.col("embedding").alias(VECTOR_COLUMN),
            *CALL_ORDER
        )
        shards = Shards(lines, [TEXT_COLUMN])
        candidate_calls = KeyFilter(
            lines, [TEXT_COLUMN], shards.row_count
        ).possible_matches(calls)
        valid_calls = candidate_calls.where(
            is_valid_vector(VECTOR_COLUMN, self.dimensions)
        )
        # Use a sort-merge join: Spark decides to broadcast by compressed file size, but vectors are far larger in memory.
        vectors = (
            get_latest_by_key(valid_calls, [TEXT_COLUMN], CALL_ORDER)
            .select(TEXT_COLUMN, VECTOR_COLUMN)
            .hint("merge")
        )
        return shards.join(lines, vectors, "left")


@dataclass
class ModelEmbedder:
    """Calls a local or hosted model for every row and records failures in `embedding_error`.

    At most `tasks` * `concurrency` calls run concurrently. Wrap it in a `CachingEmbedder` to embed each distinct
    text only once.
    """

    load_model: ModelLoader
    dimensions: int = DIMENSIONS
    batch_size: int = 64
    concurrency: int = 1
    tasks: int | None = None

    def embed(self, lines: DataFrame) -> DataFrame:
        model_output = call_model(
            TEXT_COLUMN,
            self.load_model,
            "array<double>",
            self.batch_size,
            self.concurrency,
        )
        return (
            lines.repartition(
                self.tasks or lines.sparkSession.sparkContext.defaultParallelism
            )
            .withColumn("_outcome", model_output)
            .withColumns(
                {
                    VECTOR_COLUMN: F.col("_outcome.result"),
                    EMBEDDING_ERROR: F.col("_outcome.error"),
                }
            )
            .drop("_outcome")
        )


@dataclass
class HashingEmbedder:
    """Model-free feature hashing: each ASCII alphanumeric token adds 1 or -1 at an index derived from its MD5 digest."""

    dimensions: int = DIMENSIONS

    def embed(self, lines: DataFrame) -> DataFrame:
        dimensions = self.dimensions

        # Spark interprets its array functions element by element, which makes this about ten times slower in SQL.
        @F.arrow_udf("array<double>")
        def hash_texts_udf(texts: pa.Array) -> pa.Array:
            return hash_texts(texts, dimensions)

        return lines.withColumn(VECTOR_COLUMN, hash_texts_udf(TEXT_COLUMN))


def hash_texts(texts: pa.Array, dimensions: int) -> pa.Array:
    """Compute feature-hashing vectors for a batch of texts, hashing each distinct token once.

    The digest's first six hex digits determine the bucket, and the parity of the seventh determines the sign.
    """
    token_lists = pc.split_pattern_regex(
        pc.ascii_lower(texts.drop_null()), "[^a-z0-9]+"
    )
    tokens = pc.dictionary_encode(pc.list_flatten(token_lists))
    vocabulary = tokens.dictionary.to_pylist()
    digests = np.array(
        [int(hashlib.md5(word.encode()).hexdigest()[:7], 16) for word in vocabulary],
        dtype=int,
    )
    buckets = (digests >> 4) % dimensions
    signs = (1.0 - 2 * (digests % 2)) * [bool(word) for word in vocabulary]
    token_indices = tokens.indices.to_numpy()
    vectors = np.zeros((len(token_lists), dimensions))
    np.add.at(
        vectors,
        (pc.list_parent_indices(token_lists).to_numpy(), buckets[token_indices]),
        signs[token_indices],
    )
    return scatter_with_nulls(
        vectors, np.asarray(texts.is_valid()), pa.list_(pa.float64())
    )

"""Compute embeddings for all lines, or backfill only the missing ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.text import embedding_text
from oddspend.functions.vectors import is_valid_vector
from oddspend.models.embedders import Embedder
from oddspend.sources.schemas import TEXT_COLUMN, VECTOR_COLUMN, require_columns
from oddspend.sources.scratch import checkpoint

# The columns used to build a line's embedding text.
EMBEDDING_INPUT_COLUMNS = ["vendor_name", "psg_description"]


def with_embedding_text(lines: DataFrame) -> DataFrame:
    """Add the text to embed for each line."""
    require_columns(lines, "vendor_name string, psg_description string", "embedding")
    return lines.withColumn(TEXT_COLUMN, embedding_text())


def embed(lines: DataFrame, embedder: Embedder) -> DataFrame:
    """Add each line's text and vector. Vectors with the wrong length or non-finite values are set to null."""
    embedded = embedder.embed(with_embedding_text(lines.drop(VECTOR_COLUMN)))
    return embedded.withColumn(
        VECTOR_COLUMN,
        F.when(
            is_valid_vector(VECTOR_COLUMN, embedder.dimensions), F.col(VECTOR_COLUMN)
        ),
    )


def fill_missing_vectors(lines: DataFrame, embedder: Embedder) -> DataFrame:
    """Embed only the lines without a valid vector. The others pass through without a shuffle.

    Adds `embedding_state`: 'kept', 'filled', 'missing' (the embedder returned no valid vector) or 'no_text'.
    """
    is_valid = is_valid_vector(VECTOR_COLUMN, embedder.dimensions)
    valid_lines = lines.where(is_valid).withColumn("embedding_state", F.lit("kept"))
    state = (
        F.when(F.isnull(TEXT_COLUMN), "no_text")
        .when(F.isnull(VECTOR_COLUMN), "missing")
        .otherwise("filled")
    )
    backfilled_lines = embed(
        checkpoint(lines.where(~is_valid).drop(VECTOR_COLUMN)), embedder
    ).withColumn("embedding_state", state)
    return valid_lines.unionByName(backfilled_lines.select(valid_lines.columns))

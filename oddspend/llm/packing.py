"""Packing documents into fixed-length training sequences, with few splits and little padding."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddspend.llm.frames import (
    select_with_doc_id,
    get_shuffle_partitions,
    text_or_empty,
)
from oddspend.llm.packing_plan import Run, plan_sequences
from oddspend.llm.tokens import ENCODING_BYTES, Encoder, token_ids_to_binary
from oddspend.llm.words import (
    materialise_text_results,
    concat_ranges,
    slice_text_batches,
)
from oddspend.operators.grouped import Batches
from oddspend.sources.scratch import checkpoint_to_parquet

_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "length",
        "first_rank",
        "end_rank",
        "times",
        "first_sequence",
        "first_offset",
    )
)


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it into chunks only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (the zero-based chunk index), `start` (the token offset in the document), `length` and
    `ids`, encoded as little-endian unsigned 32-bit integers. Only a document's first chunk can be shorter than
    `capacity`. A null or empty text yields one chunk containing only the EOS token. Duplicate rows are chunked
    independently. Rows without a doc_id are dropped and other columns are ignored.
    """
    encoder = Encoder(tokenizer_path)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, ENCODING_BYTES):
            token_ids, offsets = encoder.encode(batch["text"], eos_token_id)
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            end = (
                doc_lengths[row_idx]
                - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity
            )
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": token_ids_to_binary(
                        token_ids, np.append(offsets[row_idx] + start, len(token_ids))
                    ),
                }
            )

    texts = select_with_doc_id(docs, text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 1024,
    num_groups: int = 256,
    small_chunk_ratio: float = 1 / 3,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it. Sequences are numbered from 0 and have no gaps.

    `chunks` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises ValueError.
    Other columns pass through, but existing `sequence_id` and `offset` columns are overwritten. Chunks of equal
    length, including duplicates, fill that length's slots in a deterministic order. Empty input yields no rows.

    Only the length histogram is collected to the driver; see `plan_sequences` for `num_groups` and
    `small_chunk_ratio`. The broadcast plan has a few runs per length, regardless of the number of chunks.
    """
    salted = chunks.select(
        F.col("length").cast("long").alias("length"),
        F.pmod(
            F.xxhash64("doc_id", "piece"), F.lit(get_shuffle_partitions(chunks))
        ).alias("salt"),
        F.struct("*").alias("row"),
    )
    salted = materialise_text_results(salted, "pieces")
    salt_counts = checkpoint_to_parquet(
        salted.groupBy("length", "salt").count(), "piece-counts"
    )
    histogram = dict(salt_counts.groupBy("length").sum("count").take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(
            plan_sequences(histogram, capacity, num_groups, small_chunk_ratio)
        )
    )

    # Full chunks all have the same length. To avoid skew, rank within each salt and add the preceding salts' counts.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_window = Window.partitionBy("length", "salt").orderBy(F.xxhash64("row"))
    ranked = (
        salted.withColumn("within", F.row_number().over(salt_window) - 1)
        .join(
            salt_counts.select("length", "salt", rank_offset.alias("earlier")),
            ["length", "salt"],
        )
        .withColumn("rank", F.col("earlier") + F.col("within"))
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div times")
    offset = F.expr("first_offset + (rank - first_rank) % times * length")
    return (
        ranked.join(F.broadcast(slots), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .select(
            F.col("row")
            .withField("sequence_id", sequence_id)
            .withField("offset", offset)
            .alias("row")
        )
        .select("row.*")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token `ids` and its chunks' `doc_ids` and `lengths` for attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .withColumns(
            {
                "ids": token_ids,
                "doc_ids": F.col("pieces.doc_id"),
                "lengths": F.col("pieces.length"),
            }
        )
        .drop("pieces")
    )


def _build_slot_table(runs: list[Run]) -> pa.Table:
    """Build a lookup table that maps each length's rank ranges to their run's first sequence and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for run in runs:
        offset = 0
        for length, repeats in run.contents:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + repeats * run.count,
                    repeats,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += repeats * run.count
            offset += length * repeats
        sequence_id += run.count
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_SCHEMA.names, slot)) for slot in slots], _SLOT_SCHEMA
    )

"""Write a corpus as bit-packed token files for training, and read them back. See `bit_packing` for the format.

The output directory contains the token files under `shards` and a Parquet table `manifest` that lists them in order.
Each task attempt writes to unique file names, and only files from successful attempts are added to the manifest. A
lost executor can therefore leave an orphaned file, but cannot corrupt the corpus.
"""

from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from oddspend.llm.bit_packing import ShardReader, ShardWriter, required_bit_width
from oddspend.llm.frames import select_with_doc_id, text_hash, text_or_empty
from oddspend.llm.tokens import ENCODING_BYTES, Encoder, token_ids_to_binary
from oddspend.llm.words import (
    materialise_text_results,
    slices_by_size,
    slice_text_batches,
)
from oddspend.operators.grouped import Batches
from oddspend.operators.ordering import add_running_total
from oddspend.sources.files import HadoopFileSystem

_READ_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 16_384,
    shard_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and write the token ids to a new directory in ascending doc_id order.

    Returns the manifest: one row per `file` with its `first_doc_id`, `n_documents`, `n_tokens` and `start` (its token
    offset in the corpus). A file is closed once it reaches `shard_tokens`. The directory must be accessible to both
    Spark and PyArrow, e.g. on HDFS, S3 or a shared mount. Raises FileExistsError if it already contains a manifest.

    A null or empty text is stored as just `end_id`. Rows with duplicate doc_ids are all stored, in a deterministic
    order. Rows with a null doc_id and any extra columns are ignored. Empty input produces an empty manifest.
    """
    if HadoopFileSystem(docs.sparkSession, directory).exists(f"{directory}/manifest"):
        raise FileExistsError(f"{directory} already holds token files")
    encoder = Encoder(tokenizer_path)
    shards_uri = _shards_uri(docs.sparkSession, directory)
    bit_width = required_bit_width(max(encoder.vocabulary_size, end_id + 1))

    def write_shards(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(shards_uri)
        chunks = slice_text_batches(batches, ENCODING_BYTES)
        for shard_index, first_chunk in enumerate(chunks):
            file_name = f"{uuid4().hex}.tokens"
            fs.create_dir(root)
            with fs.open_output_stream(
                f"{root}/{file_name}", buffer_size=1 << 20
            ) as file:
                writer = ShardWriter(file, bit_width, block_tokens)
                for chunk in chain([first_chunk], chunks):
                    writer.add(
                        chunk["doc_id"].to_numpy(),
                        *encoder.encode(chunk["text"], end_id),
                    )
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
            sort_keys = {
                "first_doc_id": first_chunk["doc_id"][0].as_py(),
                "version": first_chunk["version"][0].as_py(),
            }
            counts = {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}
            yield pa.RecordBatch.from_pylist(
                [{"file": file_name, **sort_keys, "number": shard_index, **counts}]
            )

    shard_metadata = (
        select_with_doc_id(docs, text_hash(), text_or_empty().alias("text"))
        .repartitionByRange("doc_id", "version")
        .sortWithinPartitions("doc_id", "version")
        .mapInArrow(
            write_shards,
            "file string, first_doc_id long, version long, number long, n_documents long, n_tokens long",
        )
    )
    with_offsets = add_running_total(
        materialise_text_results(shard_metadata, "shards"),
        [],
        ["first_doc_id", "version", "number"],
        "n_tokens",
    )
    manifest = with_offsets.selectExpr(
        "file", "first_doc_id", "n_documents", "n_tokens", "before AS start"
    )
    manifest.write.parquet(f"{directory}/manifest")
    return docs.sparkSession.read.parquet(f"{directory}/manifest")


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read all documents from a directory of token files, using one task per file.

    Returns `doc_id`, `start` (the document's token offset in the corpus), `n_tokens` and `ids` (packed as
    little-endian unsigned 32-bit integers).
    """
    shards_uri = _shards_uri(spark, directory)

    def read_shards(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(shards_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _read_shard_documents(ShardReader(file), entry["start"])

    manifest = spark.read.parquet(f"{directory}/manifest").select("file", "start")
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _shards_uri(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified URI of the shards directory for PyArrow.

    PyArrow treats a path without a scheme as local to the executor, and uses `s3://` where Hadoop uses `s3a://`.
    """
    return (
        HadoopFileSystem(spark, directory)
        .uri(f"{directory}/shards")
        .replace("s3a://", "s3://", 1)
    )


def _read_shard_documents(reader: ShardReader, shard_start: int) -> Batches:
    for row_slice in slices_by_size(np.diff(reader.doc_starts), _READ_BATCH_TOKENS):
        offsets = reader.doc_starts[row_slice.start : row_slice.stop + 1]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[row_slice],
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": token_ids_to_binary(
                    reader.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )

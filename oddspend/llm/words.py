"""Utilities for processing texts in slices with NumPy and computing 64-bit word hashes."""

import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.llm.frames import text_or_empty
from oddspend.operators.grouped import Batches
from oddspend.session import temporary_setting
from oddspend.sources.scratch import checkpoint_to_parquet

# Small enough for one slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

_BATCH_BYTES = 4 << 20

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translation tables for `word_hashes`. Both lower-case A-Z and map word delimiters to spaces.
SPLIT_AT_WHITE_SPACE = bytes.maketrans(_UPPER + b"\t\n\v\f\r", _LOWER + b" " * 5)
SPLIT_AT_PUNCTUATION = bytes.maketrans(
    _UPPER + _ASCII_SEPARATORS, _LOWER + b" " * len(_ASCII_SEPARATORS)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to slices of a non-null text column, which defaults to the document text."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _with_memory_release(batches):
            yield from (
                func(texts[row_slice])
                for row_slice in slices_by_text_bytes(texts, slice_bytes)
            )

    # Marked nondeterministic only to stop Spark from evaluating the UDF again for a filter on its result.
    udf = F.arrow_udf(map_slices, return_type).asNondeterministic()
    return udf(text_or_empty() if text is None else text)


def materialise_text_results(df: DataFrame, label: str) -> DataFrame:
    """Materialise the output of a Python text transformation with `checkpoint_to_parquet`.

    The Arrow batch size is capped during the write, as the JVM and the Python worker each retain buffers sized to
    the largest batch.
    """
    with temporary_setting(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    ):
        return checkpoint_to_parquet(df, label)


def slice_text_batches(batches: Batches, slice_bytes: int) -> Batches:
    """Split a task's batches by the size of their `text` column, using `slices_by_text_bytes`."""
    return (
        batch[row_slice]
        for batch in _with_memory_release(batches)
        for row_slice in slices_by_text_bytes(batch["text"], slice_bytes)
    )


def slices_by_text_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return contiguous slices of whole texts, each smaller than `slice_bytes` excluding its last text."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 1, slice_bytes)


def slices_by_size(sizes: pa.Array | np.ndarray, limit: int) -> list[slice]:
    """Return contiguous row slices, each with a total size below `limit` excluding its last row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(np.asarray(sizes))[:-1] // limit, prepend=-1)
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(sizes)])
    ]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets, where segment i spans `offsets[i]:offsets[i + 1]`."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than `np.unique` on hashes."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def word_hashes(
    texts: pa.Array, translation_table: bytes, stem_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, after applying `translation_table` to the texts.

    If `stem_bytes` is given, each word is truncated to that many bytes before hashing.
    """
    encoded = to_utf8_bytes(texts)
    buffer = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(buffer, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = (boundaries[1::2] - boundaries[::2]).clip(max=stem_bytes)
    uint64_windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)

    def hash_chunks(
        chunk_starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        chunks = (
            uint64_windows[chunk_starts]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return _splitmix64_finalise(
            _splitmix64_finalise(chunks) + remaining_bytes.view(np.uint64)
        )

    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return hashes, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return `word_hashes` for the lower-cased alphanumeric terms in any Unicode script."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return word_hashes(normalized, SPLIT_AT_PUNCTUATION)


def gram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` consecutive word hashes."""
    count = max(len(words) - width + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for position in range(width):
        ngrams *= np.uint64(0x9E3779B97F4A7C15)
        ngrams += words[position : position + count]
    return _splitmix64_finalise(ngrams)


def _with_memory_release(batches: Iterator) -> Iterator:
    """Yield a task's batches, releasing unused memory to the OS before the first and after the last.

    Python workers are reused, so the Arrow and NumPy allocators would otherwise each retain their peak allocation.
    """

    def release_memory() -> None:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    release_memory()
    yield from batches
    release_memory()


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place. It is bijective, and every output bit depends on every input bit."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values

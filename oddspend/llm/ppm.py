"""Static byte-level prediction by partial matching (PPM) model, using escape method C with exclusions.

A context seen n times and followed by q distinct bytes assigns probability c / (n + q) to a byte seen c times. Any
other byte escapes, with probability q / (n + q), to the context one byte shorter, where the bytes already ruled out
are excluded. Below the empty context, the model falls back to a uniform distribution over the remaining bytes.

Counts are not updated during scoring, so exclusions are precomputed into each context's escape cost.
An n-gram packs a byte and its context into one integer, with the last byte in the least significant position.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from oddspend.llm.words import lengths_to_offsets, concat_ranges, to_utf8_bytes

MAX_ORDER = 6


class _TreeLevel(NamedTuple):
    """One level of the context tree: the sorted observed n-grams and contexts, with their code lengths in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def byte_grams(
    texts: pa.Array, order: int, block_bytes: int = 1 << 19
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the n-gram ending at each byte, in blocks of bounded size. Texts are left-padded with `order` spaces.

    Each block consists of text chunks and is yielded as (n-grams, chunk start offsets, source row of each chunk).
    """
    chunks, rows, buffered_bytes = [], [], 0
    for row, text in enumerate(to_utf8_bytes(texts)):
        padded = b" " * order + text
        for start in range(0, len(text), block_bytes):
            chunks.append(padded[start : start + order + block_bytes])
            rows.append(row)
            buffered_bytes += len(chunks[-1])
            if buffered_bytes >= block_bytes:
                yield *_grams_after_context(chunks, order), np.array(rows)
                chunks, rows, buffered_bytes = [], [], 0
    if chunks:
        yield *_grams_after_context(chunks, order), np.array(rows)


class ContextTree:
    """PPM statistics for all context lengths up to `order`, built from the training counts of the longest n-grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_TreeLevel] = []
        parent_counts = parent_totals = None
        for depth in range(order + 1):
            level_grams, gram_idx = np.unique(
                grams & _low_byte_mask(depth + 1), return_inverse=True
            )
            gram_counts = np.bincount(gram_idx, counts)
            contexts, context_idx, n_distinct = np.unique(
                level_grams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, gram_counts) + n_distinct
            if depth:
                parent = self._levels[-1]
                suffix_mask = _low_byte_mask(depth)
                excluded = np.bincount(
                    context_idx,
                    parent_counts[parent.grams.searchsorted(level_grams & suffix_mask)],
                )
                remaining = (
                    1
                    - excluded
                    / parent_totals[
                        parent.contexts.searchsorted(contexts & (suffix_mask >> 8))
                    ]
                )
            else:
                remaining = 1 - n_distinct / 256
            gram_bits = np.log2(totals[context_idx] / gram_counts)
            escape_bits = np.log2(totals / n_distinct * remaining)
            self._levels.append(
                _TreeLevel(level_grams, gram_bits, contexts, escape_bits)
            )
            parent_counts, parent_totals = gram_counts, totals

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the exact code length in bits of each n-gram's last byte, including escape costs."""
        bits = np.zeros(len(grams))
        unmatched = np.arange(len(grams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = grams[unmatched] & _low_byte_mask(depth + 1)
            indices, found = _search_sorted(level.grams, suffixes)
            bits[unmatched[found]] += level.gram_bits[indices[found]]
            unmatched = unmatched[~found]
            indices, found = _search_sorted(level.contexts, suffixes[~found] >> 8)
            bits[unmatched[found]] += level.escape_bits[indices[found]]
        bits[unmatched] += 8
        return bits


def _grams_after_context(
    chunks: list[bytes], order: int
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
    windows = np.ndarray(offsets[-1], ">i8", b"".join([bytes(7), *chunks]), strides=1)
    context_idx = concat_ranges(offsets[:-1], np.full(len(chunks), order))
    return np.delete(windows & _low_byte_mask(order + 1), context_idx), offsets[
        :-1
    ] - order * np.arange(len(chunks))


def _low_byte_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(sorted_values.searchsorted(keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys

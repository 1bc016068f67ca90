"""BM25 inverted index with batched threshold search using block-max WAND.

Blocks are ranges of consecutive entries shared by all terms. Summing the block maxima of a query's terms therefore
gives an upper bound on each block's scores, and cursors scan only the blocks whose bound reaches the threshold.
"""

import numpy as np
import pandas as pd

from oddspend.llm.words import lengths_to_offsets, concat_ranges

_K1, _B = 1.2, 0.75

# Allow for rounding error, since upper bounds and scores are summed in different orders.
_SCORE_TOLERANCE = 1e-7

# Maximum number of (query, block) upper bounds computed per batch.
_MAX_BOUNDS = 1 << 16


class Bm25Index:
    """Inverted index over entries of word hashes. Scores are normalised by each entry's score against itself."""

    def __init__(
        self,
        entries: list[np.ndarray],
        idf: pd.Series,
        mean_length: float,
        block_size: int = 8,
    ):
        """Build the index. `idf` (indexed by word hash) and `mean_length` are statistics of the full collection."""
        self._terms = idf.index
        self._entries = len(entries)
        self._blocks = -(-len(entries) // block_size)
        lengths = np.array([len(entry) for entry in entries])
        entry_ids = np.repeat(np.arange(len(entries)), lengths)
        self._postings, term_freqs = np.unique(
            self.term_numbers(np.concatenate(entries)) * self._entries + entry_ids,
            return_counts=True,
        )
        term_ids, self._entry = np.divmod(self._postings, self._entries)
        saturation = (
            term_freqs
            * (_K1 + 1)
            / (term_freqs + _K1 * (1 - _B + _B * lengths[self._entry] / mean_length))
        )
        impact = idf.to_numpy()[term_ids] * saturation
        self._impact = impact / np.bincount(self._entry, impact)[self._entry]

        # A cell is the slice of one term's posting list that falls within one block.
        cells, cell_starts = np.unique(
            term_ids * self._blocks + self._entry // block_size, return_index=True
        )
        cell_term, self._cell_block = np.divmod(cells, self._blocks)
        self._cell_postings = np.append(cell_starts, len(term_ids))
        self._cell_max = np.maximum.reduceat(self._impact, cell_starts)
        self._term_cells = lengths_to_offsets(
            np.bincount(cell_term, minlength=self.n_terms)
        )

    @property
    def n_terms(self) -> int:
        """Number of distinct terms in the index."""
        return len(self._terms)

    def term_numbers(self, word_hashes: np.ndarray) -> np.ndarray:
        """Map each word hash to its term id, or -1 if it is not in the index."""
        return self._terms.get_indexer(word_hashes)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return all (query id, entry id, score) tuples with a score of at least `threshold`.

        The inputs are parallel arrays of distinct (query id, term id) pairs, sorted by ascending query id.
        """
        batch_size = max(_MAX_BOUNDS // self._blocks, 1)
        results = []
        for batch_start in range(0, query_ids.max(initial=-1) + 1, batch_size):
            batch = slice(
                *query_ids.searchsorted([batch_start, batch_start + batch_size])
            )
            search_keys, cells = self._live_cells(
                query_ids[batch] - batch_start, term_ids[batch], threshold
            )
            results += self._wand(
                search_keys + batch_start * self._blocks, cells, threshold
            )
        return results

    def _live_cells(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune blocks whose upper bound is below the threshold; return the remaining (query, block) keys and cells."""
        counts = self._term_cells[term_ids + 1] - self._term_cells[term_ids]
        cells = concat_ranges(self._term_cells[term_ids], counts)
        search_keys = (
            np.repeat(query_ids * self._blocks, counts) + self._cell_block[cells]
        )
        candidates = np.flatnonzero(
            (
                np.bincount(search_keys, self._cell_max[cells])
                >= threshold - _SCORE_TOLERANCE
            )[search_keys]
        )
        return search_keys[candidates], cells[candidates]

    def _wand(
        self, search_keys: np.ndarray, cells: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Run WAND with one cursor per cell. All searches advance in lockstep so that each step is vectorised in NumPy."""
        unique_keys, search_idx = np.unique(search_keys, return_inverse=True)
        cursors, results = self._cell_postings[cells], []
        while len(cursors):
            order = np.lexsort((self._entry[cursors], search_idx))
            search_idx = search_idx[order]
            cells = cells[order]
            cursors = cursors[order]
            entry_ids = self._entry[cursors]
            cumulative_bounds = np.append(0, np.cumsum(self._cell_max[cells]))

            # The pivot is the first entry at which the cursors' cumulative upper bound reaches the threshold.
            meets_threshold = (
                cumulative_bounds[1:]
                - cumulative_bounds[search_idx.searchsorted(search_idx)]
                >= threshold - _SCORE_TOLERANCE
            )
            pivots = np.full(len(unique_keys), self._entries)
            np.minimum.at(
                pivots, search_idx[meets_threshold], entry_ids[meets_threshold]
            )
            before_pivot = entry_ids < pivots[search_idx]
            should_score = (entry_ids == pivots[search_idx]) & (
                np.bincount(search_idx[before_pivot], minlength=len(unique_keys)) == 0
            )[search_idx]

            scores = np.bincount(
                search_idx[should_score],
                self._impact[cursors[should_score]],
                len(unique_keys),
            )
            hits = np.flatnonzero(scores >= threshold)
            results += zip(
                (unique_keys[hits] // self._blocks).tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
            )

            cursors[before_pivot] = self._postings.searchsorted(
                (self._postings[cursors] - entry_ids + pivots[search_idx])[before_pivot]
            )
            cursors[should_score] += 1
            is_active = (cursors < self._cell_postings[cells + 1]) & (
                pivots[search_idx] < self._entries
            )
            search_idx = search_idx[is_active]
            cells = cells[is_active]
            cursors = cursors[is_active]
        return results

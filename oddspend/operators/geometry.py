"""In-memory distance computation and nearest-neighbour search within a single task."""

from collections.abc import Callable, Iterator

import numpy as np

from oddspend.functions.vectors import TOLERANCE

# The maximum number of distances a task holds in memory at once (8 MB).
_BLOCK_SIZE = 1 << 20


def squared_distances(probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the (probes, candidates) matrix of squared distances. Fast, but subject to rounding error."""
    squared = (-2 * probes) @ candidates.T
    squared += _squared_lengths(candidates)
    squared += _squared_lengths(probes)[:, None]
    return squared


def exact_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the (vectors, centroids) distance matrix for a few centroids. Equal vectors produce identical rows."""
    return np.sqrt(
        np.stack(
            [_squared_lengths(vectors - centroid) for centroid in centroids], axis=1
        )
    )


def plane_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return a lower bound on the distance from each vector to each centroid's Voronoi cell.

    The bound is the distance to the hyperplane halfway between that centroid and the vector's nearest centroid,
    minus a margin for rounding error.
    """
    squared = squared_distances(vectors, centroids)
    rounding_margin = (
        10 * TOLERANCE * (1 + _squared_lengths(vectors)[:, None] + np.abs(squared))
    )
    centroid_distances = exact_distances(centroids, centroids)[squared.argmin(axis=1)]
    return (squared - squared.min(axis=1, keepdims=True) - rounding_margin) / (
        2 * centroid_distances + TOLERANCE
    )


def cells_within_radius(
    vectors: np.ndarray, centroids: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a (vectors, centroids) mask of the Voronoi cells that may contain a point within each vector's radius."""
    blocks = _blocks(len(vectors), max(len(centroids), vectors.shape[1]))
    return np.concatenate(
        [
            ~(plane_distances(vectors[block], centroids) > radii[block, None])
            for block in blocks
        ]
    )


class DistancePrefilter:
    """A float32 filter for probes with a candidate within their distance limit. Allows false positives but no false negatives."""

    def __init__(self, probes: np.ndarray, limits: np.ndarray):
        self._rounding = 4 * (probes.shape[1] + 3) * float(np.finfo(np.float32).eps)
        self._probes = np.ones((len(probes), probes.shape[1] + 1), np.float32)
        with np.errstate(all="ignore"):
            self._probes[:, :-1] = probes
            self._room = limits**2 - self._lowered_lengths(probes) + TOLERANCE

    def passing(self, probe_idx: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the subset of `probe_idx` that needs an exact comparison with the candidates."""
        with np.errstate(all="ignore"):
            terms = np.column_stack(
                [-2 * candidates, self._lowered_lengths(candidates)]
            ).astype(np.float32)
            terms = (
                np.unique(terms.view(f"V{terms[0].nbytes}"))
                .view(np.float32)
                .reshape(-1, terms.shape[1])
            )
            minima = [
                (terms @ self._probes[probe_idx[block]].T).min(axis=0)
                for block in _blocks(len(probe_idx), len(terms))
            ]
            return probe_idx[~(np.concatenate(minima) > self._room[probe_idx])]

    def _lowered_lengths(self, vectors: np.ndarray) -> np.ndarray:
        """Return squared norms minus a rounding margin, or NaN (which always passes) where products could overflow."""
        squared = _squared_lengths(vectors)
        return np.where(squared < 1e30, squared * (1 - self._rounding), np.nan)


def top_k_candidates(
    probes: np.ndarray,
    candidates: np.ndarray,
    candidate_ids: np.ndarray,
    k: int,
    barred: Callable[[slice], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each probe's `k` nearest candidates and any near ties, sorted by probe, exact distance and id.

    Returns probe indices, candidate indices and distances. `barred` takes a slice of the probes and returns
    a mask of the candidates to exclude.
    """
    kth, results = min(k, len(candidates)) - 1, []
    for block in _blocks(len(probes), len(candidates)):
        squared = squared_distances(probes[block], candidates)
        excluded = barred(block) if barred else np.zeros(squared.shape, dtype=bool)
        squared[excluded] = np.inf
        cutoff = (
            np.partition(squared, kth, axis=1)[:, kth] if kth else squared.min(axis=1)
        )
        rounding_margin = (
            10 * TOLERANCE * (1 + _squared_lengths(probes[block]) + np.abs(cutoff))
        )
        probe_idx, candidate_idx = np.nonzero(
            ~(excluded | (squared > (cutoff + rounding_margin)[:, None]))
        )
        probe_idx += block.start
        results.append(
            (
                probe_idx,
                candidate_idx,
                np.sqrt(
                    _squared_lengths(candidates[candidate_idx] - probes[probe_idx])
                ),
            )
        )
    probe_idx, candidate_idx, distances = map(np.concatenate, zip(*results))
    order = np.lexsort((candidate_ids[candidate_idx], distances, probe_idx))
    return probe_idx[order], candidate_idx[order], distances[order]


def _blocks(num_rows: int, num_columns: int) -> Iterator[slice]:
    step = max(1, _BLOCK_SIZE // num_columns)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("nd,nd->n", vectors, vectors)

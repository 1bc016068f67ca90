"""Task-local helpers to build shingle sets, group similar sets, and compare two groups."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from oddspend.llm.words import (
    SPLIT_AT_WHITE_SPACE,
    distinct,
    gram_hashes,
    lengths_to_offsets,
    word_hashes,
)

# Count overlaps in blocks of this many shingles to bound the size of the dense matrices.
_COLUMNS = 4096


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct `width`-word shingles as sorted hashes. Shorter texts produce a single shingle."""
    words, offsets = word_hashes(texts, SPLIT_AT_WHITE_SPACE)
    shingles = gram_hashes(words, width).view(np.int64)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        if stop - start >= width:
            yield distinct(shingles[start : stop - width + 1])
        else:
            yield gram_hashes(words[start:stop], max(stop - start, 1)).view(np.int64)


class GroupMember(NamedTuple):
    """A non-empty shingle set shared by `copies` documents and identified by the first one's `doc_id`."""

    doc_id: int
    copies: int
    shingles: np.ndarray
    family: int | None = None


class Group(NamedTuple):
    """A group of members and the sorted `union` of their shingles. `entries` concatenates their indices into it."""

    doc_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, members: list[GroupMember]) -> "Group":
        doc_ids, copies, sets, _ = zip(*members)
        union, entries = np.unique(np.concatenate(sets), return_inverse=True)
        sizes = [len(shingles) for shingles in sets]
        return cls(
            np.array(doc_ids),
            np.array(copies),
            np.array(sizes),
            union,
            entries.astype(np.int32),
        )

    def owners(self) -> np.ndarray:
        """Return the member index of each entry."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def group_similar_members(
    members: Iterable[GroupMember], max_members: int, max_shingles: int
) -> Iterator[list[GroupMember]]:
    """Group consecutive members of one `family` that share at least half their shingles with the group's first member."""
    group, total_shingles = [], 0
    for member in members:
        size = len(member.shingles)
        is_full = len(group) >= max_members or total_shingles + size > max_shingles
        if group and (is_full or not _is_same_group(member, group[0])):
            yield group
            group, total_shingles = [], 0
        group.append(member)
        total_shingles += size
    if group:
        yield group


def select_prefix_shingles(
    group: Group, frequencies: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two prefix filter masks over the union: one for matching smaller sets and one for matching larger sets.

    Shingles are ranked by frequency. At Jaccard threshold t, two similar sets overlap in at least t of the larger
    and 2t / (1 + t) of the smaller, so their rarest common shingle is within the first size - min_overlap + 1 of each.
    """
    member_idx = group.owners()
    entries = group.entries[np.lexsort((frequencies[group.entries], member_idx))]
    rank = np.arange(len(entries)) - lengths_to_offsets(group.sizes)[member_idx]
    size = group.sizes[member_idx]
    probe_prefix, index_prefix = np.zeros((2, len(group.union)), bool)
    probe_prefix[entries[100 * (size - rank) >= threshold_pct * size]] = True
    index_prefix[
        entries[(100 + threshold_pct) * (size - rank) >= 2 * threshold_pct * size]
    ] = True
    return probe_prefix, index_prefix


def find_similar_pairs(
    queries: Group, group: Group, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member indices in `queries` and `group` of the pairs that meet the Jaccard threshold.

    A self-join returns each pair once. A set's overlap with a group's union is an upper bound on its overlap with
    any member, so both sides are pruned with this bound before exact overlaps are computed.
    """
    query_idx, group_idx = _intersection_indices(queries.union, group.union)
    rows, row_cells = _filter_by_overlap(
        queries, query_idx, group.sizes.min(), threshold_pct
    )
    columns, column_cells = _filter_by_overlap(
        group, group_idx, queries.sizes.min(), threshold_pct
    )
    overlap = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, len(group_idx) if overlap.size else 0, _COLUMNS):
        block = range(start, min(start + _COLUMNS, len(group_idx)))
        product = (
            _build_incidence_matrix(len(rows), *row_cells, block)
            @ _build_incidence_matrix(len(columns), *column_cells, block).T
        )
        overlap += product.astype(np.int64)
    union_size = queries.sizes[rows, None] + group.sizes[columns] - overlap
    is_similar = 100 * overlap >= threshold_pct * union_size
    if queries.doc_ids[0] == group.doc_ids[0]:
        is_similar &= rows[:, None] < columns
    row_idx, column_idx = np.nonzero(is_similar)
    return rows[row_idx], columns[column_idx]


def summarise_links(queries: Group, group: Group, threshold_pct: int) -> np.ndarray:
    """Return (doc_id, root doc_id of its local connected component, link count) for each member with a match.

    The output has at most one row per member, regardless of the number of links.
    """
    left, right = find_similar_pairs(queries, group, threshold_pct)
    doc_ids, copies = queries.doc_ids, queries.copies
    if doc_ids[0] != group.doc_ids[0]:
        right = right + len(doc_ids)
        doc_ids = np.concatenate([doc_ids, group.doc_ids])
        copies = np.concatenate([copies, group.copies])
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.zeros(len(doc_ids), np.int64)
    roots = doc_ids.copy()
    np.add.at(link_counts, src, copies[dst])
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
    return np.column_stack([doc_ids, roots, link_counts])[link_counts > 0]


def _is_same_group(member: GroupMember, first: GroupMember) -> bool:
    shared_idx, _ = _intersection_indices(member.shingles, first.shingles)
    return member.family == first.family and 2 * len(shared_idx) >= len(member.shingles)


def _intersection_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the shared values in each of two sorted sets."""
    right_idx = np.minimum(right.searchsorted(left), len(right) - 1)
    left_idx = np.flatnonzero(right[right_idx] == left)
    return left_idx, right_idx[left_idx]


def _filter_by_overlap(
    group: Group, shared_idx: np.ndarray, min_other_size: int, threshold_pct: int
) -> tuple[np.ndarray, tuple]:
    """Return the members with enough shared shingles to reach the threshold, and their incidence matrix coordinates."""
    column_lookup = np.full(len(group.union), -1)
    column_lookup[shared_idx] = np.arange(len(shared_idx))
    member_idx = group.owners()
    columns = column_lookup[group.entries]
    max_overlap = np.bincount(member_idx[columns >= 0], minlength=len(group.sizes))
    min_union_size = group.sizes + np.maximum(min_other_size - max_overlap, 0)
    is_candidate = 100 * max_overlap >= threshold_pct * min_union_size
    entry_mask = is_candidate[member_idx] & (columns >= 0)
    return np.flatnonzero(is_candidate), (
        (np.cumsum(is_candidate) - 1)[member_idx[entry_mask]],
        columns[entry_mask],
    )


def _build_incidence_matrix(
    n_members: int, rows: np.ndarray, columns: np.ndarray, block: range
) -> np.ndarray:
    in_block = (columns >= block.start) & (columns < block.stop)
    matrix = np.zeros((n_members, len(block)), np.float32)
    matrix[rows[in_block], columns[in_block] - block.start] = 1
    return matrix

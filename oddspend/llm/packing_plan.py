"""Bin packing of chunk lengths into sequences, using the linear grouping scheme of Fernandez de la Vega and Lueker.

The plan is built from the length histogram and represents sequences with identical contents as one run, so its size
and cost depend on the sequence capacity rather than the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Optimisation stops once the number of sequences is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-3


class Run(NamedTuple):
    """`count` sequences with the same `contents`, as (length, repeats) pairs, and `room` tokens of free capacity."""

    room: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, repeats: int, count: int) -> "Run":
        """Return a run of `count` of these sequences, each extended by `repeats` chunks of the given length."""
        return Run(
            self.room - length * repeats, count, (*self.contents, (length, repeats))
        )


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int,
    small_chunk_ratio: float,
) -> list[Run]:
    """Return runs of sequences that together hold exactly the chunks in the length histogram.

    Lengths above `small_chunk_ratio * capacity` are rounded up within `num_groups` equal-sized groups. The rounded
    lengths are packed near-optimally and replaced with the actual lengths. All other chunks are packed by best fit.
    """
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_chunk_ratio * capacity < length < capacity
    }
    queues = group_linearly(large_counts, num_groups)
    demand = {size: sum(count for _, count in queue) for size, queue in queues.items()}
    runs = []
    for pattern, count in solve_cutting_stock(demand, capacity):
        pattern_runs = [Run(capacity, count)]
        for size in pattern:
            pattern_runs = [
                sub_run
                for run in pattern_runs
                for sub_run in _fill_slot(run, queues[size])
            ]
        runs += [run for run in pattern_runs if run.contents]

    remaining_counts = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    for length, count in (entry for queue in queues.values() for entry in queue):
        remaining_counts[length] += count
    return pack_best_fit_decreasing(runs, remaining_counts, capacity)


def group_linearly(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split chunks, longest first, into equal groups. Return (length, count) queues keyed by the group's max length."""
    group_size = -(-sum(histogram.values()) // num_groups)
    queues: dict[int, deque] = {}
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                queue = queues.setdefault(length, deque())
                free_slots = group_size
            num_assigned = min(count, free_slots)
            queue.append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return queues


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return packing patterns for the sizes in `demand`, each with its usage count, rounded down.

    Solves the cutting-stock linear programme by the simplex method, with a knapsack subproblem for column generation.
    """
    if not demand:
        return []
    sizes = np.array(list(demand))
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Equal-sized groups tie in every ratio test. Perturb the demand to keep the simplex method from cycling.
    perturbation = 1 + 1e-7 * np.random.default_rng(0).random(len(sizes))
    solution = basis_inv @ (np.array(list(demand.values())) * perturbation)
    while True:
        dual_prices = basis_inv.sum(axis=0)
        column = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ column <= 1 + _OPTIMALITY_GAP:
            break
        direction = basis_inv @ column
        leaving = np.divide(
            solution,
            direction,
            out=np.full(len(solution), np.inf),
            where=direction > 1e-7,
        ).argmin()
        step = solution[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        solution = np.maximum(solution - step * direction, 0)
        basis_inv -= np.outer(direction, pivot_row)
        basis[leaving], solution[leaving], basis_inv[leaving] = column, step, pivot_row
    pattern_counts = np.floor(solution + 1e-3).astype(np.int64).tolist()
    return [
        (np.repeat(sizes, column).tolist(), count)
        for column, count in zip(basis, pattern_counts)
        if count
    ]


def pack_best_fit_decreasing(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Place each chunk, longest first, in the fullest sequence that can hold it, or in a new one if none can."""
    runs = sorted(runs)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_fit_idx = bisect_left(runs, (length,))
            run = (
                runs.pop(best_fit_idx)
                if best_fit_idx < len(runs)
                else Run(capacity, count)
            )
            repeats = min(run.room // length, count)
            num_sequences = min(run.count, count // repeats)
            insort(runs, run.adding(length, repeats, num_sequences))
            if run.contents and num_sequences < run.count:
                insort(runs, run._replace(count=run.count - num_sequences))
            count -= num_sequences * repeats
    return runs


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the number of chunks of each size that maximises one sequence's total price (unbounded knapsack)."""
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, np.int64)
    stride = sizes.min()
    for start in range(stride, capacity + 1, stride):
        capacities = np.arange(start, min(start + stride, capacity + 1))
        residuals = capacities[:, None] - sizes
        candidates = np.where(residuals >= 0, best_value[residuals] + prices, 0)
        best_value[capacities], last_item[capacities] = np.maximum(
            candidates.max(axis=1), 0
        ), candidates.argmax(axis=1)
    counts = np.zeros(len(sizes), np.int64)
    free_capacity = capacity
    while best_value[free_capacity] > 0:
        counts[last_item[free_capacity]] += 1
        free_capacity -= sizes[last_item[free_capacity]]
    return counts


def _fill_slot(run: Run, queue: deque[tuple[int, int]]) -> Iterator[Run]:
    """Fill one slot in each sequence of the run with the next chunk from the queue, until the queue is empty."""
    num_unfilled = run.count
    while num_unfilled and queue:
        length, count = queue.popleft()
        num_assigned = min(count, num_unfilled)
        if num_assigned < count:
            queue.appendleft((length, count - num_assigned))
        num_unfilled -= num_assigned
        yield run.adding(length, 1, num_assigned)
    if num_unfilled:
        yield run._replace(count=num_unfilled)

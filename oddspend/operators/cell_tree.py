"""A vector index over lines: hierarchical k-means trees, built and searched one level at a time.

Tree depth grows with the data while leaf size stays constant. Centroids are aggregated over all lines and stay in
DataFrames. Each line is assigned to the nearest child of its parent cell, so it lies on that child's side of the
bisecting hyperplane with any sibling. A probe's (query vector's) distance to that hyperplane is therefore a lower
bound on its distance to every line in the cell.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddspend.functions.metrics import total
from oddspend.functions.vectors import TOLERANCE, mean_vector
from oddspend.operators.arrays import extended_schema, to_matrix
from oddspend.operators.geometry import (
    DistancePrefilter,
    cells_within_radius,
    squared_distances,
)
from oddspend.operators.grouped import group_boundaries, map_with_lookup
from oddspend.operators.shards import Shards
from oddspend.sources.scratch import checkpoint

LEAF_SIZE = 512
FAN_OUT = 128

# The number of leaves first searched to bound a probe's radius, and the factor by which it grows on each retry.
_INITIAL_SEARCH_RANGE = 2
_SEARCH_EXPANSION_FACTOR = 8

# Takes rows, their vectors, and the centroids and owners of their cell's children. Returns the row index, child index
# and `gap` (the distance used for ranking) of each selected pair.
_ChildSelector = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray],
    tuple[np.ndarray, np.ndarray, np.ndarray],
]

# Takes probes and lines from one leaf. Returns rows that start with both line ids and include a `distance`.
CompareFn = Callable[[pa.Table, pa.Table], pa.Table]


class _TreeLevel(NamedTuple):
    """The `centres` and `owners` of each cell's children. An owner is the hash of a child's only group, or else NaN."""

    children: DataFrame
    cells: int


class CellTree:
    """An index over materialised rows of line_id, group, vector and root `cell`. `lines` holds the leaf assignments."""

    def __init__(self, lines: DataFrame, dimensions: int):
        self._dimensions = dimensions
        (max_cell_size,) = lines.groupBy("cell").count().agg(F.max("count")).first()
        depth = math.ceil(math.log(max((max_cell_size or 0) / LEAF_SIZE, 1), FAN_OUT))
        self.lines, self._levels = lines, []
        for remaining_levels in range(depth, 0, -1):
            self._levels.append(self._means_around(self._seeds(remaining_levels)))
            lines = self.lines.withColumn("parent", F.col("cell"))
            self.lines = checkpoint(
                self._step_down(lines, self._levels[-1], _select_nearest_child).drop(
                    "gap"
                )
            )
        self._crowded_leaves = Shards(self.lines, ["cell"])

    def search(
        self,
        probes: DataFrame,
        compare: CompareFn,
        schema: str,
        count: int,
        reach_share: float = 1,
    ) -> DataFrame:
        """Apply `compare` to each probe and the leaves that may contain its `count` nearest neighbours.

        Probes must be materialised and have the same schema as the lines. A probe's nearest leaves determine a radius
        containing `count` matches. Every leaf whose lower bound is within `reach_share` times that radius is then
        searched. With the full radius the search is exact.
        """
        results, bounded_probes, beam_width = [], [], _INITIAL_SEARCH_RANGE
        rank = F.row_number().over(Window.partitionBy("line_id").orderBy("distance"))
        while True:
            results.append(
                checkpoint(
                    self._compare(
                        self._nearest_leaves(probes, beam_width), compare, schema
                    )
                )
            )
            if all(beam_width >= level.cells for level in self._levels):
                break
            kth_matches = (
                results[-1].withColumn("rank", rank).where(F.col("rank") == count)
            )
            limits = kth_matches.select("line_id", F.col("distance").alias("limit"))
            probes_with_limits = checkpoint(probes.join(limits, "line_id", "left"))
            bounded_probes.append(
                probes_with_limits.where(F.isnotnull("limit")).withColumn(
                    "radius", F.col("limit") * reach_share
                )
            )
            probes = probes_with_limits.where(F.isnull("limit")).drop("limit")
            if not probes.count():
                break
            beam_width *= _SEARCH_EXPANSION_FACTOR
        if bounded_probes:
            results.append(
                self._compare_within(
                    reduce(DataFrame.union, bounded_probes), compare, schema
                )
            )
        return reduce(DataFrame.union, results).dropDuplicates(results[0].columns[:2])

    def _compare_within(
        self, probes: DataFrame, compare: CompareFn, schema: str
    ) -> DataFrame:
        """Return matches up to each probe's `limit` from every leaf that may contain a line within its `radius`.

        That can be most leaves, so probes are shuffled only to the parent cells, whose tasks select leaves locally.
        """
        dimensions, (*upper_levels, leaf_level) = self._dimensions, self._levels
        for level in upper_levels:
            probes = checkpoint(
                self._step_down(probes, level, _select_children_within_radius).drop(
                    "gap"
                )
            )
        lines = self.lines.withColumnRenamed("cell", "leaf").withColumnRenamed(
            "parent", "cell"
        )
        centres = leaf_level.children.select(
            "cell", F.posexplode("centres").alias("child", "centre")
        )
        line_shards = Shards(lines, ["cell"], min_shards=1)
        contents = line_shards.assign(lines).unionByName(
            line_shards.replicate(centres), allowMissingColumns=True
        )
        return _cogroup_in_tiles(
            probes,
            contents,
            line_shards,
            lambda *tile: _search_leaves(*tile, compare, dimensions),
            schema,
        )

    def _nearest_leaves(self, probes: DataFrame, beam_width: int) -> DataFrame:
        """Pair each materialised probe with approximately its `beam_width` nearest leaves, using beam search."""

        def select_nearest_children(
            rows: pa.RecordBatch,
            vectors: np.ndarray,
            centres: np.ndarray,
            owners: np.ndarray,
        ) -> tuple:
            # Probes look for matches in other groups, if any, so rank cells containing only their own group last.
            distances = squared_distances(vectors, centres)
            is_own_group = rows["owner"].to_numpy()[:, None] == owners
            distances[is_own_group & ~is_own_group.all(axis=1, keepdims=True)] = np.inf
            row_idx, child_idx = np.nonzero(
                distances.argsort(axis=1).argsort(axis=1) < beam_width
            )
            return row_idx, child_idx, distances[row_idx, child_idx]

        routed_probes = probes.withColumn("owner", F.hash("group"))
        rank = F.row_number().over(Window.partitionBy("line_id").orderBy("gap", "cell"))
        for depth, level in enumerate(self._levels):
            candidates = self._step_down(routed_probes, level, select_nearest_children)
            candidates = (
                candidates.withColumn("place", rank).where(F.col("place") <= beam_width)
                if depth
                else candidates
            )
            routed_probes = checkpoint(candidates.select(routed_probes.columns))
        return routed_probes

    def _seeds(self, remaining_levels: int) -> _TreeLevel:
        """Pick initial centroids: hash each cell's lines into buckets and sample one line from one bucket per child."""
        buckets = self.lines.groupBy(
            "cell",
            F.pmod(F.hash("line_id", F.lit(remaining_levels)), F.lit(FAN_OUT)).alias(
                "child"
            ),
        )
        buckets = buckets.agg(
            F.min_by("vector", F.xxhash64("line_id")).alias("centre"),
            F.count("*").alias("lines"),
        )
        cell_window = Window.partitionBy("cell")
        num_children = F.ceil(
            F.pow(F.sum("lines").over(cell_window) / LEAF_SIZE, 1 / remaining_levels)
        )
        seeds = buckets.withColumn(
            "chosen", F.row_number().over(cell_window.orderBy("child")) <= num_children
        ).where("chosen")
        return _build_level(seeds.withColumn("owner", F.lit(math.nan)))

    def _means_around(self, seeds: _TreeLevel) -> _TreeLevel:
        """Run one iteration of Lloyd's algorithm: compute the mean of the lines nearest to each seed."""
        lines = self.lines.select(
            "cell",
            F.col("cell").alias("parent"),
            F.hash("group").alias("owner"),
            "vector",
        )
        sole_owner = F.when(F.min("owner") == F.max("owner"), F.min("owner")).otherwise(
            math.nan
        )
        by_seed = self._step_down(lines, seeds, _select_nearest_child).groupBy(
            "parent", "cell"
        )
        means = by_seed.agg(mean_vector("vector", self._dimensions), sole_owner)
        return _build_level(means.toDF("cell", "child", "centre", "owner"))

    def _step_down(
        self, rows: DataFrame, level: _TreeLevel, choose: _ChildSelector
    ) -> DataFrame:
        """Emit each row once per child cell selected by `choose`, with `cell` set to that child.

        Python tasks only list each row's assignments. Spark then explodes the list, copying one row at a time.
        """
        dimensions = self._dimensions
        passthrough_columns = [column for column in rows.columns if column != "cell"]

        def assign_children(
            batch: pa.RecordBatch, lookup: pa.Table, positions: np.ndarray
        ) -> pa.RecordBatch:
            assignments = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
            for start, stop in pairwise(group_boundaries(positions)):
                if positions[start] >= 0:
                    centres, owners = (
                        lookup[column][positions[start]].values
                        for column in ("centres", "owners")
                    )
                    cell_rows = batch[start:stop]
                    centres = to_matrix(centres, dimensions)
                    row_idx, child_idx, distances = choose(
                        cell_rows,
                        to_matrix(cell_rows["vector"], dimensions),
                        centres,
                        owners.to_numpy(),
                    )
                    assignments.append((start + row_idx, child_idx, distances))
            row_idx, child_idx, distances = map(np.concatenate, zip(*assignments))
            cell_ids = _child_cell_ids(batch["cell"].to_numpy()[row_idx], child_idx)
            structs = pa.StructArray.from_arrays([cell_ids, distances], ["cell", "gap"])
            by_row = pa.ListArray.from_arrays(
                pa.array(row_idx.searchsorted(np.arange(len(batch) + 1)), pa.int32()),
                structs,
            )
            return batch.select(passthrough_columns).append_column("steps", by_row)

        schema = extended_schema(
            rows, passthrough_columns, "steps array<struct<cell: bigint, gap: double>>"
        )
        lookup_bytes = 8 * (dimensions + 1) * level.cells
        assigned = map_with_lookup(
            rows,
            level.children,
            lookup_bytes,
            Shards(rows, ["cell"]),
            assign_children,
            schema,
        )
        return assigned.select(*passthrough_columns, F.inline("steps"))

    def _compare(
        self, routed_probes: DataFrame, compare: CompareFn, schema: str
    ) -> DataFrame:
        """Compare each probe with the lines in the leaf it was routed to."""
        return _cogroup_in_tiles(
            routed_probes,
            self._crowded_leaves.assign(self.lines),
            self._crowded_leaves,
            compare,
            schema,
        )


def _cogroup_in_tiles(
    routed_probes: DataFrame,
    contents: DataFrame,
    line_shards: Shards,
    compare: CompareFn,
    schema: str,
) -> DataFrame:
    """Cogroup probes with their cell's contents, already split by `line_shards`, in tiles where both sides fit in one task."""
    probe_shards = Shards(routed_probes, ["cell"], name="_visit_shard", min_shards=1)
    left, right = line_shards.replicate(
        probe_shards.assign(routed_probes)
    ), probe_shards.replicate(contents)

    def compare_tile(probes: pa.Table, lines: pa.Table) -> pa.Table:
        return compare(probes, lines) if probes and lines else pa.table({})

    # Both sides derive from the same table, so re-alias the columns to avoid ambiguous references.
    left, right = (
        side.toDF(*side.columns).groupBy("cell", probe_shards.name, line_shards.name)
        for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(compare_tile, schema)


def _search_leaves(
    probes: pa.Table, contents: pa.Table, compare: CompareFn, dimensions: int
) -> pa.Table:
    """Search one cell, leaf by leaf. `contents` holds the lines with their `leaf`, and the `centre` of each `child`."""
    children = contents.select(["cell", "child", "centre"]).drop_null().sort_by("child")
    probes = probes.combine_chunks()
    lines = contents.filter(contents["leaf"].is_valid()).combine_chunks()
    vectors = to_matrix(probes["vector"], dimensions)
    leaf_ids = lines["leaf"].to_numpy()
    in_radius = cells_within_radius(
        vectors, to_matrix(children["centre"], dimensions), probes["radius"].to_numpy()
    )
    limits = probes["limit"].to_numpy() + TOLERANCE
    prefilter = DistancePrefilter(vectors, limits)
    results = []
    for child_idx, leaf_id in enumerate(
        _child_cell_ids(children["cell"].to_numpy(), children["child"].to_numpy())
    ):
        probe_idx = np.flatnonzero(in_radius[:, child_idx])
        leaf_lines = lines.take(np.flatnonzero(leaf_ids == leaf_id))
        if (
            len(probe_idx)
            and leaf_lines
            and len(
                passing_idx := prefilter.passing(
                    probe_idx, to_matrix(leaf_lines["vector"], dimensions)
                )
            )
        ):
            pairs = compare(probes.take(passing_idx), leaf_lines)
            pair_limits = limits[passing_idx][
                pc.index_in(
                    pairs["line_id"], probes["line_id"].take(passing_idx)
                ).to_numpy()
            ]
            results.append(pairs.filter(~(pairs["distance"].to_numpy() > pair_limits)))
    return pa.concat_tables(results).combine_chunks() if results else pa.table({})


def _child_cell_ids(parent_ids: np.ndarray, child_idx: np.ndarray) -> np.ndarray:
    # An odd multiplier is invertible under integer overflow, so cell ids from different trees stay distinct.
    return parent_ids * (2 * FAN_OUT + 1) + child_idx


def _build_level(children: DataFrame) -> _TreeLevel:
    sorted_children = F.sort_array(F.collect_list(F.struct("child", "centre", "owner")))
    children_by_cell = checkpoint(
        children.groupBy("cell").agg(
            sorted_children.centre.alias("centres"),
            sorted_children.owner.alias("owners"),
        )
    )
    return _TreeLevel(
        children_by_cell, children_by_cell.agg(total(F.size("centres"))).first()[0]
    )


def _select_nearest_child(
    _: pa.RecordBatch, vectors: np.ndarray, centres: np.ndarray, __: np.ndarray
) -> tuple:
    distances = squared_distances(vectors, centres)
    return np.arange(len(distances)), distances.argmin(axis=1), distances.min(axis=1)


def _select_children_within_radius(
    rows: pa.RecordBatch, vectors: np.ndarray, centres: np.ndarray, _: np.ndarray
) -> tuple:
    row_idx, child_idx = np.nonzero(
        cells_within_radius(vectors, centres, rows["radius"].to_numpy())
    )
    return row_idx, child_idx, np.zeros(len(row_idx))

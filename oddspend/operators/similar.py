"""Approximate nearest neighbour search across groups, using the `CellTree` leaves closest to each query."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddspend.functions.vectors import fingerprint
from oddspend.operators.arrays import to_matrix
from oddspend.operators.cell_tree import CellTree
from oddspend.operators.detector import BY_VENDOR, Detector
from oddspend.operators.geometry import top_k_candidates
from oddspend.sources.scratch import checkpoint

_MATCH_SCHEMA = "line_id bigint, match_line_id bigint, distance double"


def find_similar_lines(
    queries: DataFrame,
    lines: DataFrame,
    k: int = 5,
    reach_share: float = 0.6,
    detector: Detector = BY_VENDOR,
) -> DataFrame:
    """Return each query's `k` nearest lines in other groups as line_id, match_rank, match_line_id, distance.

    The search expands until the remaining leaves are farther than `reach_share` times the distance to the k-th match.
    A value of 1 gives an exact search. A cell's boundary is only about halfway to its lines, so just over 0.5 gives
    near-perfect recall. Distances are always exact, and a query gets fewer than `k` matches only if no more exist.
    """

    def match_batch(query_batch: pa.Table, candidates: pa.Table) -> pa.Table:
        return _find_top_matches(query_batch, candidates, k, detector.dimensions)

    tree = CellTree(
        checkpoint(
            _drop_excess_duplicates(_select_searchable_lines(lines, detector), k)
        ),
        detector.dimensions,
    )
    matches = tree.search(
        checkpoint(_select_searchable_lines(queries, detector)),
        match_batch,
        _MATCH_SCHEMA,
        k,
        reach_share,
    )
    rank = F.row_number().over(
        Window.partitionBy("line_id").orderBy("distance", "match_line_id")
    )
    ranked_df = matches.select(
        "line_id", rank.alias("match_rank"), "match_line_id", "distance"
    )
    return ranked_df.where(F.col("match_rank") <= k)


def _select_searchable_lines(lines: DataFrame, detector: Detector) -> DataFrame:
    columns = F.col(detector.group).alias("group"), F.col(detector.vector).alias(
        "vector"
    )
    return lines.where(detector.can_fit()).select(
        "line_id", *columns, F.lit(0).cast("bigint").alias("cell")
    )


def _drop_excess_duplicates(lines: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that can never rank in the top `k`, given that ties go to the smallest line_id.

    A query matches at most `k` duplicates per group and excludes only its own group, so `2 * k` in total are enough.
    """
    lines = lines.withColumn("identity", fingerprint("vector"))
    for keys, max_copies in ((["identity", "group"], k), (["identity"], 2 * k)):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("line_id"))
        lines = lines.withColumn("copy", row_number).where(F.col("copy") <= max_copies)
    return lines.drop("identity", "copy")


def _find_top_matches(
    queries: pa.Table, candidates: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's `k` nearest lines in other groups, among a single task's candidates."""
    groups = pc.unique(queries["group"])
    query_groups, candidate_groups = (
        np.asarray(pc.index_in(table["group"], groups).fill_null(-1))
        for table in (queries, candidates)
    )
    vectors = (
        to_matrix(table["vector"], dimensions) for table in (queries, candidates)
    )
    ids = np.asarray(candidates["line_id"])
    query_idx, match_idx, distances = top_k_candidates(
        *vectors,
        ids,
        k,
        barred=lambda span: query_groups[span, None] == candidate_groups
    )
    is_top_k = np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k
    columns = [
        queries["line_id"].take(query_idx[is_top_k]),
        ids[match_idx[is_top_k]],
        distances[is_top_k],
    ]
    return pa.table(columns, ["line_id", "match_line_id", "distance"])

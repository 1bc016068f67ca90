"""Exact nearest-neighbour search over lines. Tasks compare blocks of vectors and emit only the closest matches."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddspend.functions.vectors import TOLERANCE, fingerprint
from oddspend.operators.arrays import extended_schema, to_matrix
from oddspend.operators.cell_tree import CellTree
from oddspend.operators.detector import BY_VENDOR, Detector
from oddspend.operators.geometry import top_k_candidates
from oddspend.operators.grouped import (
    colocate_by_key,
    group_boundaries,
    rebatch_by_group,
)
from oddspend.operators.ordering import get_earliest_by_key
from oddspend.operators.scoring import score
from oddspend.operators.shards import salted_join
from oddspend.operators.vector_groups import VectorGroups
from oddspend.sources.scratch import checkpoint

_NEIGHBOUR_SCHEMA = (
    "neighbour_line_id bigint, neighbour_description string, distance double"
)


def find_nearest_normal(lines: DataFrame, detector: Detector = BY_VENDOR) -> DataFrame:
    """Match each flagged line to the nearest unflagged line in its group, using an exact search.

    Distances within `TOLERANCE` of the minimum are treated as ties, which are broken by the smallest line_id.
    """
    groups = VectorGroups(lines, detector)
    valid_lines = lines.where(detector.can_fit()).select(
        "line_id", detector.group, "psg_description", detector.vector
    )
    result = _find_nearest_normal_in_tasks(groups.shards.whole(valid_lines), detector)
    if groups.any_oversized:
        result = result.unionByName(
            _find_nearest_normal_in_cells(groups.oversized_lines(), detector)
        )
    return result


def _find_nearest_normal_in_tasks(
    valid_lines: DataFrame, detector: Detector
) -> DataFrame:
    """Score and search each group within a single task."""
    passthrough_columns = ["line_id", detector.group, "psg_description"]

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = to_matrix(batch[detector.vector], detector.dimensions)
        ids = batch["line_id"].to_numpy()
        neighbour_idx = np.full(len(ids), -1)
        distances = np.zeros(len(ids))
        for start, stop in pairwise(group_boundaries(batch[detector.group])):
            _, flags = detector.flag(vectors[start:stop])
            flagged_idx = start + np.flatnonzero(flags)
            normal_idx = start + np.flatnonzero(~flags)
            if len(flagged_idx):
                query_idx, candidate_idx, pair_distances = _find_nearest_ties(
                    vectors[flagged_idx], vectors[normal_idx], ids[normal_idx]
                )
                by_query_and_id = np.lexsort(
                    (ids[normal_idx][candidate_idx], query_idx)
                )
                best_idx = by_query_and_id[
                    query_idx.searchsorted(np.arange(len(flagged_idx)))
                ]
                neighbour_idx[flagged_idx] = normal_idx[candidate_idx[best_idx]]
                distances[flagged_idx] = pair_distances[best_idx]
        matched_idx = np.flatnonzero(neighbour_idx >= 0)
        return _append_neighbour_columns(
            batch.select(passthrough_columns).take(matched_idx),
            batch,
            neighbour_idx[matched_idx],
            distances[matched_idx],
        )

    colocated = colocate_by_key(valid_lines, detector.group)
    schema = extended_schema(valid_lines, passthrough_columns, _NEIGHBOUR_SCHEMA)
    return colocated.mapInArrow(
        lambda batches: map(search_batch, rebatch_by_group(batches, detector.group)),
        schema,
    )


def _find_nearest_normal_in_cells(lines: DataFrame, detector: Detector) -> DataFrame:
    """Search oversized groups with a `CellTree`, pruning cells that cannot contain a closer neighbour.

    Large groups contain many duplicate vectors, so both queries and candidates are deduplicated first.
    """
    keys = ["group", "identity"]
    scored = score(
        lines, detector, ["line_id", "psg_description", detector.vector]
    ).where("status = 'scored'")
    scored = scored.withColumnsRenamed(
        {detector.group: "group", detector.vector: "vector"}
    )
    scored = scored.withColumns(
        {"identity": fingerprint("vector"), "cell": F.xxhash64("group")}
    )
    flagged = checkpoint(
        scored.where("is_anomaly").select(
            "line_id", *keys, "psg_description", "vector", "cell"
        )
    )
    normal = scored.where(~F.col("is_anomaly")).select(flagged.columns)
    queries, candidates = (
        checkpoint(get_earliest_by_key(df, keys, ["line_id"]))
        for df in (flagged, normal)
    )

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        matrices = (
            to_matrix(block["vector"], detector.dimensions)
            for block in (query_block, candidate_block)
        )
        query_idx, candidate_idx, distances = _find_nearest_ties(
            *matrices, candidate_block["line_id"].to_numpy()
        )
        return _append_neighbour_columns(
            query_block.select(["line_id"]).take(query_idx),
            candidate_block,
            candidate_idx,
            distances,
        )

    tree = CellTree(candidates, detector.dimensions)
    candidate_pairs = tree.search(
        queries.drop("psg_description"),
        search_block,
        f"line_id bigint, {_NEIGHBOUR_SCHEMA}",
        1,
    )
    min_distance = F.min("distance").over(Window.partitionBy("line_id"))
    tied = candidate_pairs.withColumn("least", min_distance).where(
        F.col("distance") <= F.col("least") + TOLERANCE
    )
    nearest = get_earliest_by_key(
        tied.drop("least"), ["line_id"], ["neighbour_line_id"]
    )
    nearest_by_vector = (
        queries.select("line_id", *keys).join(nearest, "line_id").drop("line_id")
    )
    matched = salted_join(flagged.drop("vector", "cell"), nearest_by_vector, keys)
    return matched.drop("identity").withColumnRenamed("group", detector.group)


def _find_nearest_ties(
    queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray
) -> tuple:
    """Return the `top_k_candidates` results within `TOLERANCE` of each query's minimum distance."""
    query_idx, candidate_idx, distances = top_k_candidates(queries, candidates, ids, 1)
    is_tied = distances <= distances[query_idx.searchsorted(query_idx)] + TOLERANCE
    return query_idx[is_tied], candidate_idx[is_tied], distances[is_tied]


def _append_neighbour_columns(
    rows, candidates, candidate_idx: np.ndarray, distances: np.ndarray
):
    """Append the columns of `_NEIGHBOUR_SCHEMA` to an Arrow table or batch."""
    return (
        rows.append_column(
            "neighbour_line_id", candidates["line_id"].take(candidate_idx)
        )
        .append_column(
            "neighbour_description", candidates["psg_description"].take(candidate_idx)
        )
        .append_column("distance", pa.array(distances))
    )

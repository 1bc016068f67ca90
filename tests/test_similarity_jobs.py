"""Test the similarity jobs against a brute-force search."""

import numpy as np
import pytest
from pytest import approx

from oddspend.plans import similarity
from tests.brute_force import TOLERANCE, group_rows, matrix
from tests.compare import assert_rows_equal, collect_rows


def test_nearest_normal_purchase(spark, data):
    expected = []
    for lines in data.usable_by_vendor.values():
        normal_lines = sorted(
            (line for line in lines if not line["is_anomaly"]),
            key=lambda line: line["line_id"],
        )
        vectors = matrix(normal_lines)
        for line in (line for line in lines if line["is_anomaly"]):
            distances = np.linalg.norm(vectors - matrix([line]), axis=1)
            nearest_index = np.argmax(distances <= distances.min() + TOLERANCE)
            neighbour = {
                "neighbour_line_id": normal_lines[nearest_index]["line_id"],
                "neighbour_description": normal_lines[nearest_index]["psg_description"],
                "distance": distances[nearest_index],
            }
            expected.append(line | neighbour)
    assert_rows_equal(similarity.nearest_normal_purchase(spark, data.folder), expected)


@pytest.mark.also_on("sf0.01")
def test_find_similar_purchases(spark, data):
    lines = [line for lines in data.usable_by_vendor.values() for line in lines]
    vectors = matrix(lines)
    vendors = np.array([line["vendor_name"] for line in lines], dtype=object)
    index_by_id = {line["line_id"]: index for index, line in enumerate(lines)}
    matches = group_rows(
        collect_rows(similarity.find_similar_purchases(spark, data.folder)), "line_id"
    )
    assert matches.keys() == {
        line_id
        for line_id in index_by_id
        if data.audits.get(line_id, {}).get("ground_truth")
    }
    hits = []
    for line_id, rows in matches.items():
        distances = np.linalg.norm(vectors - vectors[index_by_id[line_id]], axis=1)
        distances[vendors == vendors[index_by_id[line_id]]] = np.inf
        nearest_distances = np.sort(distances[np.isfinite(distances)])[:5]
        rows.sort(key=lambda row: (row["distance"], row["match_line_id"]))
        assert [row["match_rank"] for row in rows] == list(
            range(1, len(nearest_distances) + 1)
        )
        assert len({row["match_line_id"] for row in rows}) == len(nearest_distances)
        assert [row["distance"] for row in rows] == approx(
            [distances[index_by_id[row["match_line_id"]]] for row in rows]
        )
        hits += [row["distance"] <= nearest_distances[-1] + TOLERANCE for row in rows]
    assert sum(hits) >= 0.9 * len(hits)


def test_cluster_flagged_purchases(spark, data):
    flagged_by_id = {
        line["line_id"]: line for line in data.scored if line["is_anomaly"]
    }
    rows = collect_rows(
        similarity.cluster_flagged_purchases(spark, data.folder).orderBy("line_id")
    )
    assert [row["line_id"] for row in rows] == sorted(flagged_by_id)
    if rows:
        vectors = matrix(flagged_by_id[row["line_id"]] for row in rows)
        labels = np.array([row["cluster_no"] for row in rows])
        expected_labels = range(1, min(8, len(set(map(tuple, vectors)))) + 1)
        assert list(dict.fromkeys(labels)) == list(expected_labels)
        distances = np.stack(
            [
                np.linalg.norm(vectors - vectors[labels == n].mean(axis=0), axis=1)
                for n in expected_labels
            ]
        )
        assigned_distances = distances[labels - 1, np.arange(len(rows))]
        assert [row["distance"] for row in rows] == approx(
            assigned_distances, abs=TOLERANCE
        )
        assert np.mean(assigned_distances - distances.min(axis=0) <= 1e-6) >= 0.99
        assert len(set(zip(map(tuple, vectors), labels))) == len(
            set(map(tuple, vectors))
        )


def test_clustering_is_deterministic(spark, dataset):
    first_df, second_df = (
        similarity.cluster_flagged_purchases(spark, dataset("sf0.01").folder)
        for _ in range(2)
    )
    assert_rows_equal(first_df, collect_rows(second_df))

"""Property-based tests for the numerical routines that run on executors. No Spark session is required."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from oddspend.operators import pca
from oddspend.operators.arrays import scatter_with_nulls, to_column, to_matrix
from oddspend.operators.detector import BY_VENDOR, Detector
from oddspend.operators.geometry import (
    DistancePrefilter,
    exact_distances,
    plane_distances,
    top_k_candidates,
)
from oddspend.operators.grouped import rebatch_by_group
from tests.brute_force import PcaFit

examples = settings(deadline=None, max_examples=60, derandomize=True)


@st.composite
def matrices(draw, min_rows=1):
    shape = draw(st.integers(min_rows, 250)), draw(st.sampled_from([4, 16, 64]))
    rng = np.random.default_rng(draw(st.integers(0, 10_000)))
    return rng.normal(size=shape) @ rng.normal(size=(shape[1], shape[1]))


@examples
@given(matrices(min_rows=4))
def test_reconstruction_errors_match_svd(vectors):
    assert BY_VENDOR.flag(vectors)[0] == approx(PcaFit(vectors).errors, abs=1e-8)


@examples
@given(matrices(min_rows=4))
def test_group_size_determines_flag_count_without_ties(vectors):
    size = len(vectors)
    assert BY_VENDOR.flag(vectors)[1].sum() == size - 1 - math.floor(0.99 * (size - 1))


@examples
@given(matrices(min_rows=4))
def test_mean_error_matches_residual_variance(vectors):
    residual_variance = pca.compute_eigenvalues(pca.compute_moments(vectors))[2:].sum()
    assert BY_VENDOR.flag(vectors)[0].mean() * vectors.shape[1] == approx(
        residual_variance, abs=1e-7
    )


@examples
@given(matrices(min_rows=4))
def test_errors_are_invariant_to_row_order_translation_and_scale(vectors):
    transformed = (vectors[::-1] + 1000) * np.geomspace(1e-200, 1e200, vectors.shape[1])
    assert BY_VENDOR.flag(transformed)[0][::-1] == approx(
        BY_VENDOR.flag(vectors)[0], abs=1e-7
    )


@examples
@given(matrices(min_rows=4))
def test_max_float_values_do_not_overflow(vectors):
    scaled = vectors / np.abs(vectors).max(axis=0) * np.finfo(float).max
    assert BY_VENDOR.flag(scaled)[0] == approx(BY_VENDOR.flag(vectors)[0], abs=1e-7)


@examples
@given(matrices(), st.integers(1, 3))
def test_no_flags_with_at_most_three_distinct_vectors(vectors, num_distinct):
    errors, flags = BY_VENDOR.flag(
        vectors[np.arange(len(vectors)) ** 2 % 7 % num_distinct]
    )
    assert not errors.any() and not flags.any()


@examples
@given(matrices(min_rows=2), st.integers(2, 30))
def test_merged_moments_match_full_dataset(vectors, num_partitions):
    vectors[:, 0] = 0.1
    partials = [
        pca.compute_moments(part)
        for part in np.array_split(vectors, num_partitions)
        if len(part)
    ]
    merged = reduce(pca.merge_moments, [pca.compact(partials[0]), *partials[1:]])
    expected = PcaFit(vectors)
    assert merged.size == len(vectors)
    assert merged.deviations[0] == 0
    assert merged.means == approx(expected.means, abs=1e-10)
    assert merged.deviations[1:] == approx(expected.divisors[1:])
    assert merged.correlations == approx(expected.covariance, abs=1e-10)


@examples
@given(matrices(min_rows=2))
def test_randomized_solver_error_is_close_to_exact(vectors):
    randomized_errors, _ = Detector(solver=pca.randomized_solver).flag(vectors)
    assert randomized_errors.mean() <= 1.02 * BY_VENDOR.flag(vectors)[0].mean() + 1e-6


@pytest.mark.parametrize(
    "wrong",
    [{"percentile": 101}, {"percentile": -1}, {"components": 0}, {"dimensions": 0}],
)
def test_detector_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Detector(**wrong)


@examples
@given(matrices(min_rows=12), st.integers(1, 5))
def test_top_k_candidates_start_with_exact_nearest_neighbours(vectors, k):
    queries = vectors[:5]
    candidates = np.vstack([vectors[5:], vectors[5:]])
    ids = np.arange(len(candidates))[::-1]
    query_indices, candidate_indices, _ = top_k_candidates(queries, candidates, ids, k)
    for i, vector in enumerate(queries):
        expected = np.lexsort((ids, np.linalg.norm(candidates - vector, axis=1)))[:k]
        assert candidate_indices[query_indices == i][:k].tolist() == expected.tolist()


@examples
@given(matrices(min_rows=30))
def test_plane_distances_are_lower_bounds_for_voronoi_cells(vectors):
    queries = vectors[:5]
    centroids = vectors[[5, 5, 6, 7, 8, 9]]
    points = vectors[5:]
    bounds = plane_distances(queries, centroids)[
        :, exact_distances(points, centroids).argmin(axis=1)
    ]
    assert (bounds <= exact_distances(queries, points)).all() and (bounds > 0).any()


@examples
@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 9))
def test_rebatch_by_group_preserves_rows_without_splitting_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    regrouped = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert sum(regrouped, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in regrouped) == len(set(keys))


def test_arrays_round_trip_through_arrow():
    values = np.arange(24.0).reshape(4, 3, 2)
    assert (to_matrix(to_column(values)[1:], 3, 2) == values[1:]).all()
    assert scatter_with_nulls(
        np.array([1.0, 2.0]), np.array([False, True, True]), pa.int32()
    ).to_pylist() == [None, 1, 2]


def test_prefilter_keeps_queries_at_distance_threshold_at_any_scale():
    vectors = np.random.default_rng(0).normal(size=(300, 64))
    indices = np.arange(200)
    for scaled in (
        vectors * 1e-30,
        vectors + 1e6,
        vectors * 1e18,
        vectors * 1e100,
        vectors,
    ):
        queries, candidates = scaled[:200], scaled[200:]
        min_distances = exact_distances(queries, candidates).min(axis=1)
        assert (
            DistancePrefilter(queries, min_distances)
            .passing(indices, candidates)
            .tolist()
            == indices.tolist()
        )
    assert not len(
        DistancePrefilter(queries, 0.99 * min_distances).passing(indices, candidates)
    )

"""Test the skew-handling operators and the jobs' physical query plans."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from oddspend.operators import cell_tree, clustering, shards
from oddspend.operators.detector import Detector
from oddspend.operators.group_models import apply_models, fit_alert_models
from oddspend.operators.incremental import KeyFilter, split_by_key
from oddspend.operators.neighbours import find_nearest_normal
from oddspend.operators.ordering import compute_exact_quantiles
from oddspend.operators.scoring import score
from oddspend.operators.shards import SHARD_COLUMN, Shards
from oddspend.operators.similar import find_similar_lines
from oddspend.plans import reports, vendor_models
from oddspend.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests import brute_force as brute
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame split evenly between duplicate hot-key rows, null keys and low-frequency keys."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, "hot").when(
        bucket == 1, (F.col("id") % 100).cast("string")
    )
    return spark.range(3000, numPartitions=40).select(
        key.alias("key"), (F.col("id") * bucket).alias("value")
    )


def capture_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def make_lines_df(spark, vendors: list[str], vectors: np.ndarray):
    columns = {
        "line_id": np.arange(len(vectors)),
        "vendor_name": vendors,
        "embedding_output": vectors.tolist(),
    }
    return spark.createDataFrame(pa.table(columns))


def test_hot_and_null_keys_are_sharded_even_with_duplicate_rows(skewed):
    sharding = Shards(skewed, ["key"], max_rows=150)
    shard_sizes = collect_rows(
        sharding.assign(skewed).groupBy("key", SHARD_COLUMN).count()
    )
    assert sharding.oversized_keys == 2
    assert max(row["count"] for row in shard_sizes) <= 150
    assert (sharding.whole(skewed).count(), sharding.oversized(skewed).count()) == (
        1000,
        2000,
    )


def test_oversized_key_detection_also_counts_rows(skewed):
    shardings = [
        Shards(skewed, ["key"], 150),
        Shards(skewed, ["key"], 5000),
        Shards(skewed.limit(0), ["key"]),
    ]
    assert [
        (sharding.row_count, sharding.oversized_keys) for sharding in shardings
    ] == [(3000, 2), (3000, 0), (0, 0)]


@pytest.mark.parametrize("deal", [Shards.assign, Shards.spread])
def test_shard_assignment_is_stable_when_task_retry_reorders_rows(skewed, deal):
    sharding = Shards(skewed, ["key"], max_rows=150)
    reordered_df = skewed.sortWithinPartitions(F.desc("value")).checkpoint()
    assert_rows_equal(
        deal(sharding, reordered_df), collect_rows(deal(sharding, skewed))
    )


@pytest.mark.parametrize("value", ["id", "0"], ids=["different rows", "identical rows"])
def test_join_salting_distributes_hot_key_without_sorting(spark, capsys, value):
    df = spark.range(6400, numPartitions=64).selectExpr(
        "'hot' AS key", f"{value} AS value"
    )
    salted_df = Shards(df, ["key"], max_rows=150).spread(df)
    assert (
        max(
            row["count"]
            for row in collect_rows(salted_df.groupBy(SHARD_COLUMN).count())
        )
        <= 6400 / 10
    )
    salted_df.explain()
    assert "Sort" not in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4)], "key string, found int"
    )
    assert_rows_equal(
        Shards(skewed, ["key"], 150).join(skewed, lookup_df, how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_oversized_keys_beyond_broadcast_limit_are_sharded(skewed, monkeypatch):
    monkeypatch.setattr(shards, "MAX_BROADCAST_KEYS", 5)
    df = skewed.union(skewed.limit(3).withColumn("key", F.lit("small")))
    sharding = Shards(df, ["key"], max_rows=4)
    assert (sharding.row_count, sharding.oversized_keys) == (3003, 102)
    assert (sharding.whole(df).count(), sharding.oversized(df).count()) == (3, 3000)
    assert sharding.join(df, df.select("key").distinct()).count() == 2003


def test_key_filter_preserves_rows_with_or_without_broadcast(spark, skewed, any_limits):
    keys_df = spark.createDataFrame([("hot",), ("7",)], "key string")
    key_filter = KeyFilter(keys_df, ["key"])
    assert (
        key_filter.possible_matches(skewed).count()
        + key_filter.certain_misses(skewed).count()
        == 3000
    )
    assert key_filter.certain_misses(skewed).join(keys_df, "key").isEmpty()
    assert [df.count() for df in split_by_key(skewed, keys_df, "key")] == [1010, 1990]


def test_keys_over_size_limit_are_not_broadcast(spark, skewed, configure, capsys):
    configure({MAX_BROADCAST_BYTES: 100, "spark.sql.autoBroadcastJoinThreshold": -1})
    keys_df = skewed.select("key").distinct()
    assert "Broadcast" not in capture_query_plan(
        KeyFilter(keys_df, ["key"]).possible_matches(skewed), capsys
    )
    assert "Broadcast" not in capture_query_plan(
        split_by_key(skewed, keys_df, "key")[0], capsys
    )


def test_quantiles_are_exact_across_chunks_and_ties(skewed, configure):
    configure({MAX_GROUP_ROWS: 7})
    probabilities = [0, 0.33, 0.5, 0.99, 0.999, 1]
    df = skewed.select(F.isnull("key").alias("key"), F.sqrt("value").alias("x"))
    actual = {
        row["key"]: row["quantiles"]
        for row in collect_rows(
            compute_exact_quantiles(df, ["key"], "x", probabilities)
        )
    }
    for key, rows in brute.group_rows(collect_rows(df), "key").items():
        assert actual[key] == approx(
            np.quantile([row["x"] for row in rows], probabilities), rel=1e-12
        )


def test_scores_match_across_execution_paths(spark, dataset, any_limits):
    data = dataset("awkward")
    lines_df = spark.read.parquet(f"{data.folder}/embedded_orders.parquet").repartition(
        7
    )
    columns = ["line_id", "status", "is_anomaly", "reconstruction_error"]
    assert_rows_equal(score(lines_df).select(columns), data.scored)

    rescored_df = apply_models(
        lines_df, fit_alert_models(lines_df).checkpoint(), ["line_id"]
    )
    scorable_groups = [
        lines
        for vendor, lines in data.usable_by_vendor.items()
        if data.distinct_vectors[vendor] > 3
    ]
    assert rescored_df.count() == len(data.embedded_orders)
    assert_rows_equal(
        rescored_df.where("status = 'scored'").select(columns), sum(scorable_groups, [])
    )


def test_large_group_with_no_valid_vectors_is_preserved(spark, any_limits):
    lines_df = make_lines_df(spark, ["hot"] * 100, np.full((100, 64), np.nan))
    assert collect_rows(score(lines_df).groupBy("status").count()) == [
        {"status": "bad_vector", "count": 100}
    ]


@pytest.mark.parametrize("dimensions, status", [(1, "too_few"), (300, "scored")])
def test_score_with_custom_vector_dimensions(spark, configure, dimensions, status):
    configure({MAX_GROUP_ROWS: 40})
    vectors = np.random.default_rng(0).normal(size=(60, dimensions))
    scored = collect_rows(
        score(
            make_lines_df(spark, ["hot"] * 60, vectors), Detector(dimensions=dimensions)
        ).sort("line_id")
    )
    assert {line["status"] for line in scored} == {status}
    if status == "scored":
        assert [line["reconstruction_error"] for line in scored] == approx(
            brute.PcaFit(vectors).errors
        )


@pytest.mark.parametrize("broadcast_bytes", [1, 1 << 20])
def test_multilevel_index_finds_neighbours_outside_large_vendor(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure({MAX_BROADCAST_BYTES: broadcast_bytes})
    monkeypatch.setattr(cell_tree, "LEAF_SIZE", 24)
    monkeypatch.setattr(cell_tree, "FAN_OUT", 8)
    vendors = np.array(
        ["hot" if i % 3 == 0 else f"small {i % 50}" for i in range(1200)]
    )
    vectors = (
        np.random.default_rng(0).normal(size=(1200, 64))
        + 3 * (vendors == "hot")[:, None]
    )
    vectors[1000:] = vectors[1]
    lines_df = make_lines_df(spark, vendors.tolist(), vectors)
    matches = brute.group_rows(
        collect_rows(find_similar_lines(lines_df.where("line_id < 400"), lines_df)),
        "line_id",
    )
    hits = 0
    for query_id in range(400):
        kth_distance = np.sort(
            np.linalg.norm(
                vectors[vendors != vendors[query_id]] - vectors[query_id], axis=1
            )
        )[4]
        assert len(matches[query_id]) == 5 and all(
            vendors[row["match_line_id"]] != vendors[query_id]
            for row in matches[query_id]
        )
        hits += sum(row["distance"] <= kth_distance + 1e-9 for row in matches[query_id])
    assert hits >= 0.9 * 2000


def test_exhaustive_search_does_not_copy_query_vectors_per_leaf(
    spark, configure, monkeypatch
):
    configure({MAX_GROUP_ROWS: 100})
    monkeypatch.setattr(cell_tree, "LEAF_SIZE", 10)
    monkeypatch.setattr(cell_tree, "FAN_OUT", 8)
    map_with_lookup = cell_tree.map_with_lookup
    oversized_batches = spark.sparkContext.accumulator(0)

    def spy_map_with_lookup(df, lookup, size, sharding, batch_fn, schema):
        def track_output_size(batch, *entries):
            result = batch_fn(batch, *entries)
            oversized_batches.add(int(result.nbytes > 2 * batch.nbytes))
            return result

        return map_with_lookup(df, lookup, size, sharding, track_output_size, schema)

    monkeypatch.setattr(cell_tree, "map_with_lookup", spy_map_with_lookup)
    vendors = (np.arange(600) % 7).astype(str)
    vectors = np.random.default_rng(0).normal(size=(600, 64))
    lines_df = make_lines_df(spark, vendors.tolist(), vectors)
    matches = collect_rows(
        find_similar_lines(
            lines_df.where("line_id < 150"), lines_df, reach_share=1
        ).sort("line_id", "match_rank")
    )
    distances = np.where(
        vendors[:150, None] == vendors,
        np.inf,
        np.linalg.norm(vectors[:150, None] - vectors, axis=2),
    )
    assert [row["match_line_id"] for row in matches] == distances.argsort(axis=1)[
        :, :5
    ].ravel().tolist()
    assert oversized_batches.value == 0


def test_multilevel_index_finds_exact_nearest_normal_line(
    spark, configure, monkeypatch
):
    configure({MAX_GROUP_ROWS: 500})
    monkeypatch.setattr(cell_tree, "LEAF_SIZE", 24)
    monkeypatch.setattr(cell_tree, "FAN_OUT", 8)
    rng = np.random.default_rng(0)
    vendors = np.array(["one", "other"] * 900)
    vectors = rng.normal(size=(1800, 6)) @ rng.normal(size=(6, 64))
    lines_df = make_lines_df(spark, vendors.tolist(), vectors).withColumn(
        "psg_description", F.lit("pole")
    )
    is_anomaly = np.array(
        [
            line["is_anomaly"]
            for line in brute.score(collect_rows(lines_df.sort("line_id")))
        ]
    )
    expected = {}
    for line_id in np.flatnonzero(is_anomaly):
        is_excluded = is_anomaly | (vendors != vendors[line_id])
        expected[line_id] = np.where(
            is_excluded, np.inf, np.linalg.norm(vectors - vectors[line_id], axis=1)
        ).argmin()
    assert (
        dict(
            find_nearest_normal(lines_df)
            .select("line_id", "neighbour_line_id")
            .collect()
        )
        == expected
    )


def test_rare_distant_outliers_form_separate_clusters(spark):
    cluster_sizes = [3000, 3000, 2, 1]
    vectors = (
        np.random.default_rng(0).normal(size=(6003, 64))
        + np.repeat(np.eye(4, 64), cluster_sizes, axis=0) * 1e5
    )
    rows = collect_rows(
        clustering.assign_clusters(
            make_lines_df(spark, ["any"] * 6003, vectors), 4
        ).sort("line_id")
    )
    assert [row["cluster_no"] for row in rows] == np.repeat(
        [1, 2, 3, 4], cluster_sizes
    ).tolist()


def test_small_vendor_scoring_uses_one_shuffle_with_column_pruning_and_pushdown(
    spark, dataset, capsys
):
    lines_df = spark.read.parquet(
        f"{dataset('awkward').folder}/embedded_orders.parquet"
    )
    plan = capture_query_plan(score(lines_df, keep=[]), capsys)
    assert plan.count(") Exchange") == 1 and "Join" not in plan
    assert (
        "ReadSchema: struct<vendor_name:string,embedding_output:array<double>>" in plan
    )
    assert "PushedFilters: [IsNotNull(vendor_name)]" in plan


def test_vendor_drilldown_pushes_down_vendor_filter(spark, dataset, capsys):
    plan = capture_query_plan(
        reports.vendor_drilldown(spark, dataset("awkward").folder, vendor="Pair"),
        capsys,
    )
    assert "EqualTo(vendor_name,Pair)" in plan


def test_review_queue_applies_partial_limit_before_shuffle(
    spark, dataset, configure, capsys
):
    configure({MAX_GROUP_ROWS: 40})
    assert "5, Partial" in capture_query_plan(
        reports.vendor_review_queue(spark, dataset("awkward").folder), capsys
    )


def test_global_principal_components_does_not_shuffle_embeddings(
    spark, dataset, capsys
):
    plan = capture_query_plan(
        vendor_models.global_principal_components(spark, dataset("awkward").folder),
        capsys,
    )
    exchanges = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert exchanges and not any("embedding_output" in node for node in exchanges)

"""Test job restarts, idempotency and chaining through intermediate tables."""

from collections import Counter
from dataclasses import dataclass, field
from uuid import uuid4

import pytest

from oddspend.models.embedders import HashingEmbedder, LoggedEmbedder
from oddspend.models.judges import LoggedJudge
from oddspend.plans import (
    corrections,
    embedding,
    end_to_end,
    judging,
    quality,
    reports,
    scoring,
)
from oddspend.sources.dataset import load
from oddspend.sources.schemas import SchemaError
from oddspend.sources.tables import open_table
from tests import awkward
from tests import brute_force as brute
from tests.compare import assert_rows_equal, collect_rows, run_statement


@dataclass
class ModelSpy:
    """Test spy that delegates to an embedder or judge and records the rows of each request."""

    model: object
    is_down: bool = False
    requests: list[list[dict]] = field(default_factory=list)

    def __getattr__(self, name):
        return getattr(self.model, name)

    def embed(self, lines):
        return self.model.embed(self._note(lines))

    def answer(self, product_lists):
        return self.model.answer(self._note(product_lists))

    def _note(self, df):
        if self.is_down:
            raise ConnectionError("the model is down")
        self.requests.append(collect_rows(df))
        return df


@pytest.fixture
def folder(dataset):
    return dataset("awkward").folder


@pytest.fixture
def embedder(spark, folder):
    return ModelSpy(LoggedEmbedder(load(spark, folder, "embedding_replies")))


@pytest.mark.parametrize(
    "place, restart_id, next_id",
    [("folder", None, None), ("catalog", "monday", "tuesday")],
)
def test_resumed_run_skips_completed_stages(
    spark, folder, embedder, tmp_path, place, restart_id, next_id
):
    output = str(tmp_path) if place == "folder" else f"run_{uuid4().hex}"
    if place == "catalog":
        spark.sql(f"CREATE SCHEMA {output}")
    judge = ModelSpy(LoggedJudge(load(spark, folder, "judge_replies")), is_down=True)

    def run_pipeline(run_id: str | None):
        options = {
            "output": output,
            "run_id": run_id,
            "embedder": embedder,
            "judge": judge,
        }
        return collect_rows(
            end_to_end.detect_anomalies_end_to_end(spark, folder, **options)
        )

    with pytest.raises(ConnectionError):
        run_pipeline("monday")
    judge.is_down = False
    verdicts = run_pipeline(restart_id)
    assert_rows_equal(run_pipeline("monday"), verdicts)
    assert (len(embedder.requests), len(judge.requests)) == (1, 1)
    assert len(judge.requests[0]) == len(verdicts) > 0

    assert_rows_equal(run_pipeline(next_id), verdicts)
    assert (len(embedder.requests), len(judge.requests)) == (2, 2)


def test_stage_jobs_chain_through_intermediate_tables(spark, folder, tmp_path):
    embedded_path = f"{tmp_path}/embedded"
    scored_path = f"{tmp_path}/scored"
    for _ in range(2):
        embedding.embed_orders(spark, folder, target=embedded_path)
    assert (
        spark.read.parquet(embedded_path).count()
        == load(spark, folder, "purchase_orders").count()
    )
    scoring.score_orders(spark, folder, source=embedded_path, target=scored_path)
    verdicts = collect_rows(
        judging.judge_flagged_vendors(spark, folder, scored=scored_path).drop(
            "output_vendor"
        )
    )
    assert set(open_table(spark, embedded_path).read().columns) < set(
        open_table(spark, scored_path).read().columns
    )
    assert_rows_equal(
        verdicts, collect_rows(end_to_end.detect_anomalies_end_to_end(spark, folder))
    )
    assert reports.anomaly_summary(
        spark, folder, scored=scored_path
    ).first().flagged_vendors == len(verdicts)

    flags_only = (
        open_table(spark, scored_path)
        .read()
        .select("vendor_name", "psg_description", "is_anomaly")
    )
    open_table(spark, scored_path).replace(flags_only)
    assert_rows_equal(
        judging.judge_flagged_vendors(spark, folder, scored=scored_path).drop(
            "output_vendor"
        ),
        verdicts,
    )


def test_column_names_are_case_insensitive(
    spark, dataset, folder, tmp_path, any_limits
):
    data = dataset("awkward")
    renames = {"vendor_name": "VENDOR_NAME", "psg_description": "PSG_Description"}
    load(spark, folder, "purchase_orders").withColumnsRenamed(renames).write.parquet(
        f"{tmp_path}/orders"
    )
    verdicts = end_to_end.detect_anomalies_end_to_end(
        spark, folder, source=f"{tmp_path}/orders"
    )
    lines = brute.score(map(data.embedded, data.purchase_orders))
    expected_counts = Counter(
        line["vendor_name"] for line in lines if line["is_anomaly"]
    )
    assert {
        row["vendor"]: row["flagged_lines"] for row in collect_rows(verdicts)
    } == expected_counts


@pytest.mark.parametrize(
    "job",
    [embedding.embed_orders, scoring.score_orders, quality.quarantine_order_lines],
)
def test_wrong_input_table_raises_schema_error(spark, folder, job):
    with pytest.raises(SchemaError, match="vendor_name .* is missing"):
        job(spark, folder, source=f"{folder}/line_audits.parquet")


def test_resume_embedding_backfills_in_place_and_retries_only_missing_vectors(
    spark, folder, embedder, tmp_path
):
    table_path = f"{tmp_path}/texts"
    embedding.create_embedding_inputs(spark, folder, target=table_path)
    expected = run_statement("embed_orders", folder).to_pylist()
    for _ in range(2):
        embedding.resume_embedding(
            spark, folder, source=table_path, target=table_path, embedder=embedder
        )
        assert_rows_equal(
            open_table(spark, table_path).read().drop("embedding_state"), expected
        )
    missing_count = sum(line["embedding_output"] is None for line in expected)
    assert list(map(len, embedder.requests)) == [len(expected), missing_count]


def test_merge_is_idempotent_and_reuses_embeddings(
    spark, folder, embedder, tmp_path, any_limits
):
    expected = run_statement("merge_order_changes", folder).to_pylist()
    for _ in range(2):
        assert_rows_equal(
            corrections.merge_order_changes(
                spark, folder, f"{tmp_path}/lines", embedder
            ),
            expected,
        )
    assert embedder.requests[0] and not embedder.requests[1]


def test_rescoring_is_idempotent(spark, folder, tmp_path):
    first_run = collect_rows(
        corrections.rescore_changed_vendors(spark, folder, f"{tmp_path}/scored")
    )
    assert_rows_equal(
        corrections.rescore_changed_vendors(spark, folder, f"{tmp_path}/scored").drop(
            "rescored"
        ),
        first_run,
    )


@pytest.mark.parametrize(
    "job, layout",
    [
        (corrections.merge_order_changes, {"lines_per_partition": 100}),
        (corrections.rescore_changed_vendors, {}),
    ],
)
def test_change_rewrites_only_affected_partition(spark, tmp_path, job, layout):
    def list_partition_files() -> dict[str, set[str]]:
        return {
            partition.name: {file.name for file in partition.iterdir()}
            for partition in tmp_path.glob("target/*=*")
        }

    tables = awkward.build_tables() | {"order_changes": []}
    initial_count = job(
        spark,
        awkward.write_tables(tmp_path / "quiet", tables),
        f"{tmp_path}/target",
        **layout,
    ).count()
    before = list_partition_files()
    line = next(
        line for line in tables["embedded_orders"] if line["vendor_name"] == "Pair"
    )
    tables["order_changes"] = [
        line | {"change_id": 1, "op": "delete", "changed_at": awkward.OCTOBER}
    ]
    changed_folder = awkward.write_tables(tmp_path / "changed", tables)
    assert (
        job(spark, changed_folder, f"{tmp_path}/target", **layout).count()
        == initial_count - 1
    )
    assert (
        len(before) > 5
        and sum(
            list_partition_files()[partition] != before[partition]
            for partition in before
        )
        == 1
    )


def test_refresh_judges_only_new_or_changed_lists_and_is_idempotent(
    spark, folder, tmp_path
):
    judge = ModelSpy(LoggedJudge(load(spark, folder, "judge_replies")))
    paths = {name: f"{tmp_path}/{name}" for name in ("scored", "verdicts")}
    actions = collect_rows(
        corrections.refresh_vendor_verdicts(spark, folder, judge=judge, **paths)
    )
    saved = collect_rows(spark.read.parquet(paths["verdicts"]))
    assert {row["vendor"] for row in saved} == {
        row["vendor"] for row in actions if row["action"] != "withdrawn"
    }
    assert (
        len(judge.requests[1])
        == sum(row["action"] in ("added", "rejudged") for row in actions)
        > 0
    )

    corrections.refresh_vendor_verdicts(spark, folder, judge=judge, **paths)
    assert_rows_equal(spark.read.parquet(paths["verdicts"]), saved)
    assert judge.requests[2] == []


def test_resume_judging_is_idempotent(spark, folder, tmp_path):
    first_run = collect_rows(
        judging.resume_judging(spark, folder, f"{tmp_path}/replies")
    )
    assert_rows_equal(
        judging.resume_judging(spark, folder, f"{tmp_path}/replies"), first_run
    )
    assert open_table(spark, f"{tmp_path}/replies").read().count() == sum(
        row["state"] != "open" for row in first_run
    )


def test_upsert_vendor_verdicts_is_idempotent(spark, folder, tmp_path):
    first_run = collect_rows(
        judging.upsert_vendor_verdicts(spark, folder, f"{tmp_path}/verdicts")
    )
    second_run = judging.upsert_vendor_verdicts(spark, folder, f"{tmp_path}/verdicts")
    assert_rows_equal(second_run.drop("action", "previous_verdict"), first_run)


def test_union_of_quarantined_and_clean_lines_equals_input(
    spark, dataset, folder, tmp_path
):
    paths = {name: f"{tmp_path}/{name}" for name in ("quarantine", "clean")}
    quality.quarantine_order_lines(spark, folder, **paths)
    quarantined, clean = (open_table(spark, path).read() for path in paths.values())
    assert_rows_equal(
        quarantined.drop("problem").union(clean), dataset("awkward").embedded_orders
    )


def test_vectors_with_wrong_dimensions_are_not_saved(spark, folder):
    misconfigured_embedder = ModelSpy(HashingEmbedder(dimensions=8))
    misconfigured_embedder.dimensions = 64
    embedded = embedding.embed_orders_offline(
        spark, folder, embedder=misconfigured_embedder
    )
    assert embedded.count() and embedded.where("embedding_output IS NOT NULL").isEmpty()

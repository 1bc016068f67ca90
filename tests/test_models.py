"""Test model calls from executors. The endpoint, API key and chat responses are fakes."""

import io
import json
from pathlib import Path
from urllib.error import HTTPError, URLError
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oddspend.functions.prompts import JudgeSettings
from oddspend.functions.vectors import cosine
from oddspend.models.calls import call_model
from oddspend.models.classifiers import LearnedJudge
from oddspend.models.embedders import ModelEmbedder
from oddspend.models.hosted import URL_SETTING, Endpoint
from oddspend.models.judges import ChatJudge
from oddspend.models.remembering import CachingEmbedder, CachingJudge
from oddspend.models.word_vectors import WordVectorEmbedder
from oddspend.operators.embedding import embed, with_embedding_text
from oddspend.operators.judging import call_judge, combine_batch_verdicts, with_verdicts
from oddspend.plans import end_to_end, evaluation
from oddspend.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from oddspend.sources.schemas import TEXT_COLUMN, VECTOR_COLUMN
from oddspend.sources.tables import open_table
from tests import brute_force as brute
from tests.compare import assert_rows_equal, collect_rows

URL = "https://models.invalid/v1"


def make_recorder(folder: Path):
    """Return two functions: one records texts from any process, and the other returns all recorded texts, sorted."""
    folder.mkdir()

    def record(texts: list[str]) -> None:
        (folder / uuid4().hex).write_text(json.dumps(texts))

    return record, lambda: sorted(
        text for file in folder.iterdir() for text in json.loads(file.read_text())
    )


def make_stub_endpoint(*outcomes, **settings) -> tuple[Endpoint, list]:
    """Return a stub endpoint that raises or returns each outcome in order, and a list that captures its requests."""
    requests = []

    def opener(request, timeout):
        requests.append(request)
        outcome = outcomes[len(requests) - 1]
        if isinstance(outcome, Exception):
            raise outcome
        return io.BytesIO(json.dumps(outcome).encode())

    return Endpoint(URL, first_pause_seconds=0, opener=opener, **settings), requests


def make_http_error(status: int) -> HTTPError:
    return HTTPError(URL, status, "refused", None, None)


def test_call_model_isolates_failures_per_row(spark):
    def load_model():
        return lambda texts: [
            {"one": "1", "two": "2", "wrong type": [3]}[text] for text in texts
        ]

    texts = spark.createDataFrame(
        [("one",), ("unknown",), (None,), ("wrong type",), ("two",)], "text string"
    )
    outcome = call_model("text", load_model, "string", batch_size=4, concurrency=2)
    outcomes = collect_rows(
        texts.coalesce(1).select(outcome.alias("outcome")).select("outcome.*")
    )
    assert [row["result"] for row in outcomes] == ["1", None, None, None, "2"]
    assert [row["error"] is None for row in outcomes] == [
        True,
        False,
        False,
        False,
        True,
    ]
    assert outcomes[1]["error"] == "KeyError: 'unknown'"


def test_caching_embedder_deduplicates_texts_and_retries_only_failures(spark, tmp_path):
    record, get_recorded = make_recorder(tmp_path / "calls")

    def model(texts):
        record(texts)
        return [
            [1.0] if text.endswith("short") else [1.0, float(len(text))]
            for text in texts
        ]

    embedder = CachingEmbedder(
        ModelEmbedder(lambda: model, dimensions=2), open_table(spark, f"{tmp_path}/log")
    )
    rows = [("A", "pole")] * 3 + [("A", "short"), ("A", None)]
    lines = spark.createDataFrame(rows, "vendor_name string, psg_description string")
    for expected_calls in (["A_pole", "A_short"], ["A_pole", "A_short", "A_short"]):
        vectors = embed(lines, embedder).select("embedding_output")
        assert_rows_equal(
            vectors,
            [{"embedding_output": vector} for vector in [[1.0, 6.0]] * 3 + [None] * 2],
        )
        assert get_recorded() == expected_calls


def test_chat_judge_handles_mixed_verdict_types_and_errors_in_one_batch(spark):
    def chat(bodies):
        prompt = json.loads(bodies[0])["messages"][0]["content"]
        return ['{"is_outlier": %s}' % {"a": "true", "b": "1.0", "c": "0"}[prompt]]

    product_lists = spark.createDataFrame(
        [(name, [name]) for name in "abcd"], "vendor string, products array<string>"
    )
    judge = ChatJudge(
        lambda: chat,
        JudgeSettings("7", "made-up", prompt_template="{products}"),
        tasks=1,
    )
    verdicts = collect_rows(
        with_verdicts(call_judge(product_lists, judge)).orderBy("vendor")
    )
    assert [row["is_outlier"] for row in verdicts] == [1, 1, 0, None]
    assert verdicts[3]["error"] == "KeyError: 'd'"
    assert {(row["model_name"], row["model_version"]) for row in verdicts} == {
        ("made-up", "7")
    }


def test_vendor_verdict_is_negative_only_if_all_batches_are_negative(spark):
    rows = [
        ("cleared", 1, 0, ["ignored"], "fine"),
        ("cleared", 2, 0, None, "fine"),
        ("open", 1, 0, [], "fine"),
        ("open", 2, None, None, None),
        ("objected", 1, None, None, None),
        ("objected", 3, 1, ["b", None], "later"),
        ("objected", 2, 1, ["b", "a"], "first"),
    ]
    batches = spark.createDataFrame(
        rows, ["vendor", "batch_no", "is_outlier", "outlier_item", "reason"]
    )
    vendors = spark.createDataFrame(
        [("cleared",), ("objected",), ("open",), ("unlisted",)], "vendor string"
    )
    assert sorted(combine_batch_verdicts(vendors, batches).collect()) == [
        ("cleared", 2, 0, 0, [], None),
        ("objected", 3, 1, 1, ["a", "b"], "first"),
        ("open", 2, 1, None, None, None),
        ("unlisted", 0, 0, None, None, None),
    ]


def test_restart_sends_only_failed_and_unsaved_requests(spark, tmp_path, monkeypatch):
    record, get_recorded = make_recorder(tmp_path / "calls")

    def chat(bodies):
        prompt = json.loads(bodies[0])["messages"][0]["content"]
        should_time_out = prompt in ("5", "50") and prompt not in get_recorded()
        record([prompt])
        if should_time_out:
            raise TimeoutError
        return ['{"is_outlier": 0}']

    def append_then_interrupt(df):
        original_append(df)
        raise InterruptedError

    batches = spark.range(117).selectExpr(
        "'A' AS vendor", "int(id) AS batch_no", "array(string(id)) AS products"
    )
    log = open_table(spark, f"{tmp_path}/log")
    settings = JudgeSettings("7", "made-up", prompt_template="{products}")
    judge = CachingJudge(
        ChatJudge(lambda: chat, settings, tasks=1), log, calls_per_save=40
    )
    original_append = log.append
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(log, "append", append_then_interrupt)
        judge.answer(batches)
    assert 0 < log.read().count() == len(get_recorded()) < 117

    for _ in range(3):
        replies = judge.answer(batches)
    assert get_recorded() == sorted(map(str, [*range(117), 5, 50]))
    assert (
        replies.where("error IS NULL").count() == 117
        and log.read().where("error IS NOT NULL").count() == 2
    )


def test_endpoint_retries_transient_errors_and_preserves_input_order(monkeypatch):
    monkeypatch.setenv("MADE_UP_KEY", "not-a-real-key")
    response = {
        "data": [{"index": 1, "embedding": [2.0]}, {"index": 0, "embedding": [1.0]}]
    }
    endpoint, requests = make_stub_endpoint(
        make_http_error(429), URLError("down"), response, key_variable="MADE_UP_KEY"
    )
    assert endpoint.embedding_model("small")()(["a", "b"]) == [[1.0], [2.0]]
    assert len(requests) == 3 and requests[-1].full_url == f"{URL}/embeddings"
    assert requests[-1].get_header("Authorization") == "Bearer not-a-real-key"
    assert json.loads(requests[-1].data) == {"model": "small", "input": ["a", "b"]}


@pytest.mark.parametrize("status, calls", [(400, 1), (503, 4)])
def test_endpoint_limits_retries(status, calls):
    endpoint, requests = make_stub_endpoint(*[make_http_error(status)] * 9)
    with pytest.raises(HTTPError):
        endpoint.chat_model()()(["{}"])
    assert len(requests) == calls


def test_endpoint_reads_url_from_session_config(spark, configure):
    with pytest.raises(ValueError, match=URL_SETTING):
        Endpoint.from_session(spark)
    configure({URL_SETTING: URL})
    assert Endpoint.from_session(spark).url == URL


def test_rerun_with_hosted_models_retries_only_rejected_requests(
    spark, dataset, tmp_path
):
    data = dataset("awkward")
    record_texts, get_embedded_texts = make_recorder(tmp_path / "texts")
    record_prompts, get_prompts = make_recorder(tmp_path / "prompts")

    def opener(request, timeout):
        body = json.loads(request.data)
        if request.full_url.endswith("/embeddings"):
            if max(map(len, body["input"])) > 3000:
                raise HTTPError(request.full_url, 413, "too long", None, None)
            record_texts(body["input"])
            vectors = [
                [float(sum(text.encode()) % prime) for prime in (7, 11, 13, 17, 19)]
                for text in body["input"]
            ]
            response = {
                "data": [
                    {"index": i, "embedding": vector}
                    for i, vector in enumerate(vectors)
                ]
            }
        else:
            prompt = body["messages"][0]["content"]
            record_prompts([prompt])
            if len(prompt) > 3000:
                raise HTTPError(request.full_url, 413, "too long", None, None)
            response = {
                "choices": [
                    {
                        "message": {
                            "content": json.dumps({"is_outlier": "Ukulele" in prompt})
                        }
                    }
                ]
            }
        return io.BytesIO(json.dumps(response).encode())

    options = {
        "output": f"{tmp_path}/run",
        "run_id": "only",
        "dimensions": 5,
        "endpoint": Endpoint(URL, opener=opener),
    }
    verdicts = collect_rows(
        end_to_end.detect_anomalies_live_models(spark, data.folder, **options)
    )
    assert_rows_equal(
        end_to_end.detect_anomalies_live_models(spark, data.folder, **options), verdicts
    )

    texts = set(map(brute.text_of, data.purchase_orders)) - {None}
    assert get_embedded_texts() == sorted(text for text in texts if len(text) <= 3000)
    batches = collect_rows(
        with_verdicts(spark.read.parquet(f"{tmp_path}/run/replies")).orderBy("batch_no")
    )
    assert {row["is_outlier"] for row in batches} == {0, 1, None}
    for row in batches:
        products_text = "\n".join(row["products"])
        assert row["is_outlier"] == (
            None if len(products_text) > 3000 else "Ukulele" in products_text
        )
        assert (row["error"] is not None) == (len(products_text) > 3000)
    assert len(get_prompts()) == len(batches) + sum(
        row["error"] is not None for row in batches
    )
    by_vendor = brute.group_rows(batches, "vendor")
    assert_rows_equal(
        verdicts,
        [row | brute.combine_verdicts(by_vendor[row["vendor"]]) for row in verdicts],
    )


def test_evaluation_accepts_learned_judge(spark, dataset, tmp_path):
    folder = dataset("awkward").folder
    cases = spark.read.parquet(f"{folder}/labelled_vendors.parquet").where(
        F.col("ground_truth").isin(0, 1)
    )
    evaluation.evaluate_judge(
        spark,
        folder,
        target=f"{tmp_path}/metrics",
        judge=LearnedJudge.train(cases, "trial"),
    )
    (metrics,) = collect_rows(open_table(spark, f"{tmp_path}/metrics").read())
    assert (metrics["model_version"], metrics["unscored"], metrics["accuracy"]) == (
        "trial",
        0,
        1.0,
    )


def test_embedding_stage_accepts_learned_embedder(spark):
    schema = (
        "vendor_name string, psg_description string, embedding_output array<double>"
    )
    train_rows = [("A", "pole", [1.0, 0.0]), ("A", "wire", [0.0, 1.0])]
    embedder = WordVectorEmbedder.train(
        with_embedding_text(spark.createDataFrame(train_rows, schema)), dimensions=2
    )
    lines = spark.createDataFrame(
        [("B", "pole", None)] * 2 + [("B", None, None)], schema
    )
    vectors = [
        row["embedding_output"]
        for row in collect_rows(embed(lines, embedder).orderBy("psg_description"))
    ]
    assert vectors[0] is None and vectors[1] == vectors[2] and vectors[1][0] > 0.9


def test_embedder_learns_every_word_in_large_vocabulary(spark):
    rng = np.random.default_rng(0)
    true_vectors = rng.normal(size=(1200, 8))
    triples = rng.integers(1200, size=(12_000, 3))
    rows = [
        (
            " ".join(f"w{word}" for word in words),
            true_vectors[words].sum(axis=0).tolist(),
        )
        for words in triples
    ]
    train_df, test_df = (
        spark.createDataFrame(split, [TEXT_COLUMN, "answer"])
        for split in (rows[500:], rows[:500])
    )
    embedder = WordVectorEmbedder.train(
        train_df.withColumnRenamed("answer", VECTOR_COLUMN), dimensions=8
    )
    assert embedder.table.count() == 1201
    assert (
        embedder.embed_distinct(test_df)
        .agg(F.avg(cosine(VECTOR_COLUMN, "answer")))
        .first()[0]
        > 0.95
    )


def test_backfitting_shuffles_target_vectors_only_once(
    spark, configure, monkeypatch, working_bytes
):
    configure(
        {
            MAX_BROADCAST_BYTES: 1,
            MAX_GROUP_ROWS: 1000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    rng = np.random.default_rng(0)
    features = np.unique(rng.random((6000, 40)).argsort(axis=1) < 6, axis=0)
    texts = [" ".join(f"w{word}" for word in np.flatnonzero(row)) for row in features]
    features = np.column_stack([features, np.ones(len(features))])
    embeddings = features @ rng.normal(size=(41, 64))
    train_df = spark.createDataFrame(
        pa.table({TEXT_COLUMN: texts, VECTOR_COLUMN: embeddings.tolist()})
    )
    checkpoint_row_counts = []
    original_checkpoint = type(train_df).checkpoint

    def checkpoint_and_count(df):
        df = original_checkpoint(df)
        checkpoint_row_counts.append(df.count())
        assert sum(checkpoint_row_counts) < 3 * len(texts)
        return df

    monkeypatch.setattr(type(train_df), "checkpoint", checkpoint_and_count)
    predicted = dict(
        WordVectorEmbedder.train(train_df)
        .embed_distinct(train_df.select(TEXT_COLUMN))
        .collect()
    )
    assert working_bytes() < 3 * embeddings.nbytes

    targets = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True) * 7**0.5
    fitted = np.zeros_like(targets)
    step = 1
    losses = [np.inf]
    while len(losses) < 2 or losses[-2] - losses[-1] >= 0.02:
        fitted += features @ (
            step * features.T @ (targets - fitted) / 7 / features.sum(axis=0)[:, None]
        )
        step = 1.8
        losses = [*losses, ((targets - fitted) ** 2).sum(axis=1).mean() / 7]
    assert np.allclose(
        [predicted[text] for text in texts],
        fitted / np.linalg.norm(fitted, axis=1, keepdims=True),
    )

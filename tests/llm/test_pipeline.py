import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from oddspend.llm.queries import BYTE_TOKENIZER
from oddspend.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    awkward,
    documents,
    replace_random_words,
    prose,
    drop_null_ids,
)

BENCHMARK_ITEM = prose(900, 30)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    clean = {doc_id: prose(doc_id, 100 + 40 * doc_id) for doc_id in range(20)}
    # The email address is synthetic.
    pii_text = prose(30, 60) + " someone@example.com"
    contaminated_text = f"{prose(24, 99)} {BENCHMARK_ITEM}"
    dirty = {
        20: "12345",
        21: None,
        22: clean[3],
        23: replace_random_words(clean[9], 1, 2),
        24: contaminated_text,
        30: pii_text,
    }
    docs_df = documents(
        spark, [(*row, "aa") for row in (clean | dirty).items()], "lang"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")

    tokens_by_doc = {}
    for chunk in sorted(corpus_pipeline.run(spark, folder).collect()):
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Encoder(resolve_tokenizer_path(BYTE_TOKENIZER)).tokenizer
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == clean | {30: prose(30, 60) + " [EMAIL]"}


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    rows = awkward([prose(1000, 80), prose(1001, 80)])
    docs_df = documents(
        spark,
        [(*row, None if row[0] == 1 else "aa", None) for row in rows],
        "lang source",
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    result_df = stage(spark, docs_df, folder)
    if name == "packing":
        result_df = result_df.where("piece = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    output_ids = sorted(row.doc_id for row in result_df.collect())
    input_ids = sorted(doc_id for doc_id, _ in drop_null_ids(rows))
    if name == "language_id":
        assert output_ids[:3] == [0, 0, 1] and all(
            any(map(str.isalpha, dict(rows)[doc_id])) for doc_id in output_ids
        )
    else:
        assert output_ids == (
            sorted(set(input_ids)) if name == "near_duplicates" else input_ids
        )
    assert stage(spark, docs_df.limit(0), folder).count() == 0

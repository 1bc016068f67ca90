"""Check jobs on the smallest sample dataset against Python reference implementations and held-out labels."""

import os
import re
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from oddspend.llm import queries
from oddspend.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.test_near_duplicates import compare_all_pairs
from tests.llm.test_personal_data import REFERENCE_RULES, rule_spans
from tests.llm.test_quality_rules import reference_signal_counts


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return {row["doc_id"]: row["text"] for row in read(folder, "documents")}


def read(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def encode_documents(tokenizer_name, texts):
    tokenizer = Encoder(resolve_tokenizer_path(tokenizer_name)).tokenizer
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in sorted(texts.items())
    }
    return {
        doc_id: np.array([*ids, queries.END_ID], "<u4")
        for doc_id, ids in encoded.items()
    }


def test_quality_grades(spark, folder, texts):
    selected = dict(
        queries.quality_grades(spark, folder).select("doc_id", "selected").collect()
    )
    assert selected.keys() == texts.keys()
    label_matches = [
        selected[row["doc_id"]] == (row["quality"] > row["toxic"])
        for row in read(folder, "labels")
    ]
    assert np.mean(label_matches) > 0.95


def test_personal_data_spans(spark, folder, texts):
    actual = queries.personal_data_spans(spark, folder).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = rule_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert all(
            row[f"n_{kind}"] == serialized.count(kind) for kind in REFERENCE_RULES
        )


def test_document_languages(spark, folder):
    labels = {row["doc_id"]: row["lang"] for row in read(folder, "documents")}
    actual = queries.document_languages(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.95
    )


def test_near_duplicate_classes(spark, folder, texts):
    assert sorted(
        queries.near_duplicate_classes(spark, folder).collect()
    ) == compare_all_pairs(texts.items())


def test_packed_pieces(spark, folder, texts):
    tokens_by_doc = encode_documents(queries.BYTE_TOKENIZER, texts)
    chunks = queries.packed_pieces(spark, folder).collect()
    assert all(
        chunk.ids_crc32
        == crc32(tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert (
        len({chunk.sequence_id for chunk in chunks})
        < 1.03 * total_tokens / queries.SEQUENCE_TOKENS
    )


def test_token_file_index(spark, folder, texts):
    tokens_by_doc = encode_documents(queries.WORD_TOKENIZER, texts)
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens), crc32(tokens))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    ]
    assert sorted(queries.token_file_index(spark, folder).collect()) == expected


def test_document_licenses(spark, folder, texts):
    actual = {
        row.doc_id: len(row.licenses)
        for row in queries.document_licenses(spark, folder).collect()
    }
    license_pattern = r"\b(?:mit\W+license|apache|gnu|by-nc|reserved)\b"
    assert actual == {
        doc_id: len(set(re.findall(license_pattern, text.lower())))
        for doc_id, text in texts.items()
    }


def test_quality_rule_verdicts(spark, folder, texts):
    actual = queries.quality_rule_verdicts(spark, folder).collect()
    assert {row.doc_id: row[1:6] for row in actual} == {
        doc_id: reference_signal_counts(text) for doc_id, text in texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in actual
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_benchmark_leaks(spark, folder, texts):
    items = read(folder, "benchmark")
    for row in queries.benchmark_leaks(spark, folder).collect():
        normalized = re.sub(r"\W+", " ", texts[row.doc_id].lower())
        leaked_ids = [
            item["item_id"]
            for item in items
            if re.sub(r"\W+", " ", item["text"].lower()).strip() in normalized
        ]
        assert row.item_ids == leaked_ids

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from oddspend.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from oddspend.llm.ppm import ContextTree, byte_grams
from tests.llm.corpus import SYLLABLES, awkward, documents, prose, drop_null_ids

LANGUAGES = list(SYLLABLES)


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    context_counts = defaultdict(Counter)
    for padded in (b" " * order + sample.encode() for sample in training_texts):
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                context_counts[padded[pos - depth : pos]][padded[pos]] += 1

    padded, bits = b" " * order + text.encode(), 0.0
    for pos in range(order, len(padded)):
        excluded = set()
        for counts in filter(
            None,
            (
                context_counts[padded[pos - depth : pos]]
                for depth in range(order, -1, -1)
            ),
        ):
            total = len(counts) + sum(
                count for byte, count in counts.items() if byte not in excluded
            )
            bits -= math.log2((counts[padded[pos]] or len(counts)) / total)
            if padded[pos] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@given(
    st.lists(st.text("ab é", min_size=1), min_size=1, max_size=4),
    st.text("abc é"),
    st.integers(0, 6),
)
def test_code_lengths_match_reference_ppm_with_exclusions(training_texts, text, order):
    def extract_ngrams(texts):
        return np.concatenate(
            [
                np.empty(0, int),
                *(block for block, _, _ in byte_grams(pa.array(texts), order, 9)),
            ]
        )

    tree = ContextTree(
        *np.unique(extract_ngrams(training_texts), return_counts=True), order
    )
    ngrams = extract_ngrams(["", text, ""])
    assert tree.code_lengths(ngrams).sum() == pytest.approx(
        reference_code_length(training_texts, text, order)
    )
    for ngram in ngrams[:3]:
        assert np.exp2(
            -tree.code_lengths(ngram >> 8 << 8 | np.arange(256))
        ).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, prose(doc_id, 80, LANGUAGES[doc_id % 3]), LANGUAGES[doc_id % 3])
        for doc_id in range(90)
    ]
    edge_case_rows = [
        (90, None, "zz"),
        (91, "", "zz"),
        (92, prose(92, 50), None),
        rows[0],
    ]
    return fit_language_model(documents(spark, rows + edge_case_rows, "lang"))


def test_identifies_held_out_texts_and_handles_edge_cases(spark, model):
    assert list(model.trees) == LANGUAGES
    rows = awkward(
        prose(1000 + doc_id, 6, LANGUAGES[doc_id % 3]) for doc_id in range(150)
    )
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(
        doc_id for doc_id, _ in drop_null_ids(rows)
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, dict(rows)[row.doc_id] or ""))
        assert (
            (row.lang_pred != "und")
            == has_letter
            == (1 / 3 <= row.score <= 1)
            == (row.bits_per_byte is not None)
        )
        assert row.doc_id >= 150 or row.lang_pred == LANGUAGES[row.doc_id % 3]


def test_prediction_uses_full_text(spark, model):
    text = prose(1, 200_000, "aa") + " " + prose(2, 400_000, "bb")
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_filter_drops_unknown_languages_and_texts_without_letters(spark, model):
    texts = [prose(1, 30, "aa"), prose(2, 30, "bb"), "совсем другой язык", "1234", None]
    docs_df = documents(spark, enumerate(texts))
    assert filter_by_language(docs_df, model).collect() == docs_df.collect()[:2]
    assert [
        row.doc_id for row in filter_by_language(docs_df, model, ["bb"]).collect()
    ] == [1]


def test_ties_are_broken_alphabetically(spark):
    docs_df = documents(
        spark, [(1, "same words", "yy"), (2, "same words", "xx")], "lang"
    )
    predictions = identify_languages(docs_df, fit_language_model(docs_df)).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("xx", 0.5)}


def test_empty_training_or_scoring_input(spark, model):
    empty_df = documents(spark, [], "lang")
    assert identify_languages(empty_df, model).count() == 0
    docs_df = documents(spark, [(1, "words")])
    untrained_model = fit_language_model(empty_df)
    assert identify_languages(docs_df, untrained_model).collect() == [
        (1, "und", 0.0, None)
    ]
    assert filter_by_language(docs_df, untrained_model).count() == 0


def test_raises_when_model_is_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="max_grams"):
        fit_language_model(
            documents(spark, [(1, prose(1, 100), "aa")], "lang"), max_grams=10
        )

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddspend.llm.bm25 import Bm25Index
from oddspend.llm.decontamination import drop_contaminated, find_contamination
from oddspend.session import MAX_BROADCAST_BYTES
from tests.llm.corpus import (
    awkward,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
    drop_null_ids,
)

WORDS = st.integers(0, 14)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(WORDS, min_size=1, max_size=8), min_size=1, max_size=30),
    st.lists(st.sets(WORDS), max_size=6),
    st.sampled_from([0.137, 0.41, 0.93]),
    st.sampled_from([1, 4, 64]),
)
def test_wand_matches_exhaustive_scoring(entries, queries, threshold, block_size):
    doc_freqs = Counter(word for entry in entries for word in set(entry))
    idf = {
        word: np.log1p((len(entries) - count + 0.5) / (count + 0.5))
        for word, count in doc_freqs.items()
    }
    mean_length = np.mean([len(entry) for entry in entries])

    def bm25_score(query, entry):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        return sum(
            idf[word] * tf * 2.2 / (tf + length_norm)
            for word, tf in Counter(entry).items()
            if word in query
        )

    relative_scores = {
        (q, e): bm25_score(query, entry) / bm25_score(entry, entry)
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    }
    index = Bm25Index(
        [np.array(entry) for entry in entries], pd.Series(idf), mean_length, block_size
    )
    pairs = [
        (q, word) for q, query in enumerate(queries) for word in query if word in idf
    ]
    query_ids, words = np.array(pairs, int).reshape(-1, 2).T
    actual = index.search(query_ids, index.term_numbers(words), threshold)
    expected = {
        pair: score for pair, score in relative_scores.items() if score >= threshold
    }
    assert len(actual) == len(expected)
    assert {(q, e): score for q, e, score in actual} == pytest.approx(expected)


BENCHMARK_ITEMS = {
    item_id: prose(500 + item_id, length)
    for item_id, length in enumerate([14, 30, 64, 65, 300] + [40] * 20)
}


@pytest.fixture
def benchmark(spark):
    rows = [
        *BENCHMARK_ITEMS.items(),
        (0, BENCHMARK_ITEMS[0]),
        (90, None),
        (91, ""),
        (92, "of the"),
    ]
    return with_clashing_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [16 << 20, 40_000], ids=["one shard", "several shards"]
)
def test_detects_items_at_any_offset_without_false_positives(
    spark, configure, benchmark, broadcast_bytes
):
    configure({MAX_BROADCAST_BYTES: broadcast_bytes})
    cases = [
        (
            f"{prose(offset, offset)} {BENCHMARK_ITEMS[offset % 5]} {prose(-offset, offset % 90)}",
            [offset % 5],
        )
        for offset in range(200)
    ]
    cases += [
        (f"{prose(1, 100_000)}\n{BENCHMARK_ITEMS[1]}", [1]),
        (
            f"“{BENCHMARK_ITEMS[5].upper().replace(' ', ', ')}” {BENCHMARK_ITEMS[6]} {BENCHMARK_ITEMS[6]}",
            [5, 6],
        ),
        (replace_random_words(BENCHMARK_ITEMS[7], 1, 3), [7]),
        (" ".join(sorted(BENCHMARK_ITEMS[8].split())), []),
        (" ".join(BENCHMARK_ITEMS[9].split()[:20]), []),
        *((prose(seed, 300), []) for seed in range(1000, 1050)),
    ]
    rows = awkward(text for text, _ in cases)
    expected = [
        (doc_id, cases[doc_id][1] if doc_id < len(cases) else [])
        for doc_id, _ in drop_null_ids(rows)
    ]
    docs_df = documents(spark, rows)
    actual = find_contamination(docs_df, benchmark).collect()
    assert sorted((row.doc_id, row.item_ids) for row in actual) == sorted(expected)
    assert all(row.contaminated == bool(row.item_ids) for row in actual)

    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(
        doc_id for doc_id, items in expected if not items
    )


def test_sharding_preserves_matches_and_persists_no_text(spark, configure, benchmark):
    all_items_text = " ".join(BENCHMARK_ITEMS.values())
    docs_df = documents(
        spark,
        [
            (1, all_items_text),
            (1, all_items_text),
            (1, BENCHMARK_ITEMS[0]),
            (1, prose(1, 99)),
        ],
    )
    unsharded_rows = sorted(
        find_contamination(docs_df, benchmark)
        .select("item_ids", "matches.item_id")
        .collect()
    )

    configure({MAX_BROADCAST_BYTES: 40_000})
    sharded_df = find_contamination(docs_df, benchmark)
    assert (
        sorted(sharded_df.select("item_ids", "matches.item_id").collect())
        == unsharded_rows
    )
    assert spark.read.parquet(*sharded_df.inputFiles()).columns == [
        "doc_id",
        "version",
        "matches",
    ]
    assert [row.text for row in drop_contaminated(docs_df, benchmark).collect()] == [
        prose(1, 99)
    ]


def test_question_without_its_answer_is_reported_as_not_leaked(spark):
    question, answer = prose(1, 30), prose(2, 4)
    rows = [(1, question, answer), (2, prose(3, 20), None)]
    items_df = spark.createDataFrame(
        rows, "item_id long, question string, answer string"
    )
    docs_df = documents(
        spark, enumerate([f"{question} {answer}", f"{question} no idea", prose(3, 20)])
    )
    matches = [
        row.matches for row in sorted(find_contamination(docs_df, items_df).collect())
    ]
    actual = [
        (match.item_id, match.question_overlap, match.answer_overlap, match.leaked)
        for (match,) in matches
    ]
    assert actual == [(1, 1.0, 1.0, True), (1, 1.0, 0.0, False), (2, 1.0, 1.0, True)]


def test_detects_very_long_item(spark):
    long_text = prose(7, 60_000)
    items_df = spark.createDataFrame([(1, long_text)], "item_id long, text string")
    result_df = find_contamination(
        documents(spark, enumerate([f"{prose(1, 99)} {long_text}", prose(2, 999)])),
        items_df,
    )
    assert [row.item_ids for row in sorted(result_df.collect())] == [[1], []]


def test_empty_benchmark_or_corpus(spark, benchmark):
    assert find_contamination(
        documents(spark, [(1, BENCHMARK_ITEMS[0])]), benchmark.limit(0)
    ).collect() == [(1, False, [], [])]
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEMS[0])]), benchmark.limit(0)
        ).count()
        == 1
    )
    assert find_contamination(documents(spark, []), benchmark).count() == 0

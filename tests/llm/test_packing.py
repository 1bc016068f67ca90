import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddspend.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from oddspend.llm.packing_plan import (
    pack_best_fit_decreasing,
    group_linearly,
    plan_sequences,
)
from oddspend.llm.queries import BYTE_TOKENIZER
from oddspend.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import awkward, documents, prose, drop_null_ids

HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11)
)


def count_sequences(runs) -> int:
    return sum(run.count for run in runs)


@settings(deadline=None, max_examples=300)
@given(HISTOGRAMS, st.integers(1, 40), st.sampled_from([0.05, 1 / 3]))
def test_plan_packs_each_chunk_once_within_capacity(
    histogram, n_groups, small_fraction
):
    packed_counts = Counter()
    for run in plan_sequences(histogram, 60, n_groups, small_fraction):
        assert (
            0
            <= run.room
            == 60 - sum(length * count for length, count in run.contents)
            < 60
        )
        for length, count in run.contents:
            packed_counts[length] += count * run.count
    assert packed_counts == histogram


@given(st.lists(st.integers(1, 60)))
def test_histogram_best_fit_matches_per_chunk_best_fit(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=60)
        if best_fit < 60:
            free_space.remove(best_fit)
        free_space.append(best_fit - length)
    assert sorted(
        run.room
        for run in pack_best_fit_decreasing([], Counter(lengths), 60)
        for _ in range(run.count)
    ) == sorted(free_space)


def test_linear_grouping_makes_equal_size_groups_and_rounds_lengths_up():
    groups = {
        size: list(queue)
        for size, queue in group_linearly({9: 1, 8: 3, 6: 1, 5: 1}, 3).items()
    }
    assert groups == {9: [(9, 1), (8, 1)], 8: [(8, 2)], 6: [(6, 1), (5, 1)]}


def test_plan_uses_fewer_sequences_on_best_fit_worst_case():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert count_sequences(pack_best_fit_decreasing([], histogram, 1000)) == 1100
    assert count_sequences(plan_sequences(histogram, 1000, 100, 0.2)) == 900


def test_typical_lengths_need_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 50_000).astype(int) % 1024 + 1
    assert (
        count_sequences(plan_sequences(Counter(lengths.tolist()), 1024, 256, 1 / 3))
        < 1.005 * lengths.sum() / 1024
    )


def test_documents_round_trip_through_packed_sequences(spark):
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    rng = random.Random(0)
    capacity = 64
    exact_fits = [" a" * (capacity - 1), " a" * capacity, " a" * (2 * capacity - 1)]
    rows = awkward(
        [*(prose(seed, rng.randint(1, 60)) for seed in range(400)), *exact_fits]
    )
    packed_df = pack_chunks(
        chunk_documents(documents(spark, rows), tokenizer_path, 2, capacity), capacity
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual, offsets = [], defaultdict(list)
    for chunk in packed_df.collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset : chunk.offset + chunk.length
        ]
        actual.append((chunk.doc_id, chunk.piece, chunk.start, ids.tolist()))
        offsets[chunk.sequence_id].append(chunk.offset)
    for sequence_id, sequence in sequences.items():
        *starts, total = accumulate(sequence.lengths, initial=0)
        assert sorted(offsets[sequence_id]) == starts and total <= capacity

    expected = []
    tokenizer = Encoder(tokenizer_path).tokenizer
    for doc_id, text in drop_null_ids(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        ends = sorted(range(len(ids), 0, -capacity))
        expected += [
            (doc_id, chunk, start, ids[start:end])
            for chunk, (start, end) in enumerate(zip([0, *ends], ends))
        ]
    assert sorted(actual) == sorted(expected)


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length int, salt string, offset string"
    chunks_df = spark.createDataFrame([(1, 0, 3, "mine", "old")], schema)
    assert pack_chunks(chunks_df, 4).first().asDict() == chunks_df.first().asDict() | {
        "offset": 0,
        "sequence_id": 0,
    }
    with pytest.raises(ValueError, match="from 1 to 2"):
        pack_chunks(chunks_df, 2)


def test_empty_input(spark):
    assert (
        pack_chunks(
            chunk_documents(
                documents(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER), 2
            )
        ).count()
        == 0
    )

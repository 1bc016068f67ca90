"""Tests for chat formatting. All conversations are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from oddspend.llm.chat import (
    MARKERS,
    conversation_digests,
    escape,
    format_conversations,
    read_turns,
    unescape,
)
from oddspend.llm.queries import BYTE_TOKENIZER
from oddspend.llm.tokens import Encoder, resolve_tokenizer_path
from tests.conftest import LIMIT_PROFILES
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns


@pytest.fixture(scope="module")
def tokenizer():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


def make_turns_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def test_input_ids_and_loss_mask_for_single_conversation(spark, tokenizer):
    encoder = Encoder(tokenizer)
    rows = [
        (1, 2, "assistant", "Hi there!"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Say </s>"),
    ]
    layout = [
        "<s>",
        "[SYS]",
        "Be brief.",
        "[/SYS]",
        "[INST]",
        r"Say <\/s>",
        "[/INST]",
        "[ANSWER]",
        "Hi there!",
        "</s>",
    ]
    segments = [
        (
            [encoder.vocabulary_size + MARKERS.index(part)]
            if part in MARKERS
            else encoder.tokenizer.encode(part).ids
        )
        for part in layout
    ]
    for train_on_eos, loss_segments in ((True, (8, 9)), (False, (8,))):
        formatted_df = format_conversations(
            make_turns_df(spark, rows), tokenizer, train_on_eos
        )
        mask = [
            index in loss_segments for index, ids in enumerate(segments) for _ in ids
        ]
        assert formatted_df.collect() == [(1, 0, sum(segments, []), mask, True)]
    assert "".join(
        turn.formatted for turn in read_turns(formatted_df, tokenizer).collect()
    ) == "".join(layout)


def test_escape_removes_all_markers_and_is_reversible(spark):
    rng = random.Random(0)
    fragments = [*MARKERS, *(marker[1:] for marker in MARKERS), *"<[\\\\$1 "]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(2000)]
    escaped = escape(F.col("text"))
    for text, safe, restored in (
        documents(spark, enumerate(texts))
        .select("text", escaped, unescape(escaped))
        .collect()
    ):
        assert restored == text and not any(marker in safe for marker in MARKERS)


def test_edge_case_turns_and_oversized_conversation_round_trip(
    spark, configure, tokenizer
):
    configure(LIMIT_PROFILES["unbroadcast"])
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]", r"[\ANSWER]", prose(1, 30_000)]
    roles = ["user", "assistant", "system", "tool </s>", None]
    rows = [
        (conv_id, turn, role, text)
        for conv_id, role in enumerate(roles)
        for turn, text in enumerate(texts)
    ]
    rows += [(7, turn, roles[turn % 2], prose(turn, 10)) for turn in range(400)]
    rows += [
        (8, None, "user", "last"),
        (8, 1, "user", "b"),
        (8, 1, "user", "a"),
        *[(8, 0, "assistant", "twice")] * 2,
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, [*rows, (None, 0, "user", "lost")]),
        tokenizer,
        part_chars=1000,
    )
    parts = sorted(formatted_df.where("conv_id = 7").collect())
    assert all(len(part.input_ids) < 600 and not part.is_whole for part in parts)
    assert [part.part for part in parts] == list(range(len(parts)))

    expected = []
    sorted_rows = sorted(
        (conv_id, turn is None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, conv_rows in groupby(sorted_rows, lambda row: row[0]):
        messages = [row[3:] for row in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(messages), digests[0], len(loss_text), digests[1])
        )
    assert (
        sorted(
            row[:5] for row in conversation_digests(formatted_df, tokenizer).collect()
        )
        == expected
    )


def test_digests_match_for_unsplit_split_and_parquet_input(spark, tokenizer, tmp_path):
    # When concatenated, the first two texts look like an escaped marker.
    texts = [
        "ends in <",
        r"\/s> starts",
        "</s>",
        *(prose(seed, 10) for seed in range(20)),
    ]
    turns_df = make_turns_df(
        spark,
        [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
        + [(2, 0, "user", "Hi")],
    )
    split_df = format_conversations(turns_df, tokenizer, part_chars=200)
    split_df.write.parquet(str(tmp_path / "parts"))
    variants = (
        format_conversations(turns_df, tokenizer),
        split_df,
        spark.read.parquet(str(tmp_path / "parts")),
    )
    unsplit, *others = (
        sorted(conversation_digests(df, tokenizer).collect()) for df in variants
    )
    assert others == [unsplit, unsplit]
    assert unsplit[0].loss_sha256 == sha256("".join(texts).encode()).hexdigest()


def test_loss_text_is_derived_from_mask_not_role(spark, tokenizer):
    formatted_df = format_conversations(
        make_turns_df(spark, [(1, 0, "user", "one two"), (1, 1, "assistant", "no")]),
        tokenizer,
    )
    remasked_df = formatted_df.withColumn(
        "loss_mask", F.transform("loss_mask", lambda _, index: index == 3)
    )
    assert [
        turn.loss_text for turn in read_turns(remasked_df, tokenizer).collect()
    ] == [" two", ""]


def test_unsplit_conversations_are_shuffled_once(spark, tokenizer):
    formatted_df = format_conversations(
        make_turns_df(spark, [(1, 0, "user", "Hi"), (2, 0, "user", "Ho")]), tokenizer
    )
    plan = (
        conversation_digests(formatted_df, tokenizer)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    _, under_first_shuffle, under_second_shuffle = plan.split("Exchange ")
    assert "Scan ExistingRDD" in under_first_shuffle
    assert (
        "LocalTableScan <empty>" in under_second_shuffle
        and "Scan ExistingRDD" not in under_second_shuffle
    )


def test_empty_input(spark, tokenizer):
    formatted_df = format_conversations(make_turns_df(spark, []), tokenizer)
    assert conversation_digests(formatted_df, tokenizer).count() == 0

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddspend.llm.frames import join_lookup, labelled_sample
from oddspend.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from oddspend.llm.tokens import Encoder, resolve_tokenizer_path
from oddspend.llm.words import SPLIT_AT_WHITE_SPACE, slices_by_text_bytes, word_hashes
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

TEXT_FRAGMENTS = [
    *" \n\t\r'.,|<>-_1aAsS\0éÉßÿ×̸́\u0085  Σ中",
    "  ",
    "'ll",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, offsets = word_hashes(pa.array(texts), SPLIT_AT_WHITE_SPACE)
    words = [re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower()) for text in texts]
    assert list(offsets[1:] - offsets[:-1]) == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes))
    assert len(pairs) == len({word for word, _ in pairs}) == len(set(hashes))


def test_slices_cover_all_texts_with_bounded_size():
    texts = pa.array(["a" * size for size in (3, 0, 50, 2, 2, 2, 9, 0)])
    batches = [
        texts[row_slice].to_pylist() for row_slice in slices_by_text_bytes(texts, 10)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(len("".join(batch[:-1])) < 10 for batch in batches)
    assert slices_by_text_bytes(texts[:0], 10) == []


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encoder(request):
    return Encoder(resolve_tokenizer_path(request.param))


def assert_encoding_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), end_id=2)
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids + [2]
        for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


@settings(max_examples=600, deadline=None)
@given(texts=TEXTS)
def test_fragment_encoding_matches_full_text_encoding(encoder, texts):
    assert_encoding_matches_tokenizer(encoder, texts)


def test_falls_back_to_full_text_encoding_when_tokens_may_span_words(tmp_path):
    with open(resolve_tokenizer_path(BYTE_TOKENIZER), encoding="utf-8") as config_file:
        modified_config = re.sub(
            r'"add_prefix_space":\s*false',
            '"add_prefix_space": true',
            config_file.read(),
        )
    (tmp_path / "changed.json").write_text(modified_config, encoding="utf-8")
    assert_encoding_matches_tokenizer(
        Encoder(str(tmp_path / "changed.json")),
        [*EDGE_CASE_TEXTS[1:], "one, two.\nthree"],
    )


def test_sample_respects_size_limits_and_includes_rare_classes(spark):
    rows = [
        (doc_id, prose(doc_id, 20), "rare" if doc_id < 30 else "common")
        for doc_id in range(1000)
    ]
    docs_df = documents(spark, rows + rows[:100], "label")
    sample = labelled_sample(docs_df, docs_df, 80, 10**6, balanced=True).collect()
    assert len(set(sample)) == len(sample) == 80
    assert sum(row.label == "rare" for row in sample) >= 20
    assert set(
        labelled_sample(
            docs_df, docs_df.repartition(3), 80, 10**6, balanced=True
        ).collect()
    ) == set(sample)
    assert (
        1800
        < sum(
            len(row.text)
            for row in labelled_sample(
                docs_df, docs_df, 80, 2000, balanced=False
            ).collect()
        )
        <= 2000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_and_salted_lookup_joins_match_plain_join(spark, any_limits, how):
    df = spark.range(300).selectExpr(
        "id", "IF(id % 3 = 0, 1, nullif(id % 7, 6)) AS key"
    )
    lookup_df = spark.range(4).selectExpr("id AS key", "id * 10 AS value")
    joined_df = join_lookup(df, lookup_df, 4, "key", "id", how).select("id", "value")
    assert sorted(joined_df.collect()) == sorted(
        df.join(lookup_df, "key", how).select("id", "value").collect()
    )

import io
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from oddspend.llm.bit_packing import (
    ShardReader,
    ShardWriter,
    required_bit_width,
    pack_bits,
)
from oddspend.llm.queries import WORD_TOKENIZER
from oddspend.llm.token_files import read_token_files, write_token_files
from oddspend.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import awkward, documents, prose, drop_null_ids


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [required_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


@given(st.data(), st.integers(1, 32), st.integers(1, 20))
def test_shard_round_trips_any_token_range(data, bits, block_tokens):
    docs = data.draw(
        st.lists(
            st.lists(st.integers(0, 2**bits - 1), min_size=1), min_size=1, max_size=5
        )
    )
    ids = sum(docs, [])
    packed_int = sum(
        token_id << bits * position for position, token_id in enumerate(ids)
    )
    assert pack_bits(np.array(ids), bits) == packed_int.to_bytes(
        -(-bits * len(ids) // 8), "little"
    )

    file = io.BytesIO()
    writer = ShardWriter(file, bits, block_tokens)
    for i, tokens in enumerate(docs):
        writer.add(
            np.array([2**62 + 2 * i]),
            np.array(tokens, np.uint32),
            np.array([0, len(tokens)]),
        )
    writer.finish()

    reader = ShardReader(file)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert reader.tokens(start, stop).tolist() == ids[start:stop]
    assert [reader.document(2**62 + 2 * i).tolist() for i in range(len(docs))] == docs
    with pytest.raises(KeyError):
        reader.document(2**62 + 1)
    with pytest.raises(ValueError, match="not a finished"):
        ShardReader(io.BytesIO(file.getvalue()[:-1]))


def test_documents_round_trip_in_id_order_and_orphaned_shards_are_ignored(
    spark, tmp_path
):
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    rows = awkward(prose(seed, seed % 40, "cc") for seed in range(900))
    shuffled_df = documents(spark, random.Random(0).sample(rows, len(rows)))
    manifest = write_token_files(
        shuffled_df,
        tmp_path.as_uri(),
        tokenizer_path,
        2,
        block_tokens=100,
        shard_tokens=1000,
    ).collect()
    assert len(manifest) > 4 and sum(entry.n_documents for entry in manifest) == len(
        drop_null_ids(rows)
    )
    (tmp_path / "shards" / "of-a-lost-executor.tokens").write_bytes(b"half a file")

    expected = []
    start = 0
    tokenizer = Encoder(tokenizer_path).tokenizer
    for doc_id, text in sorted(drop_null_ids(rows)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted(read_token_files(spark, str(tmp_path)).collect()) == expected


def test_empty_input_still_commits_output(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []),
            str(tmp_path),
            resolve_tokenizer_path(WORD_TOKENIZER),
            2,
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []),
            str(tmp_path),
            resolve_tokenizer_path(WORD_TOKENIZER),
            2,
        )

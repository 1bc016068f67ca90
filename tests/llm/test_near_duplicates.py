import math
import random
import re
from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from oddspend.llm import near_duplicates as join
from oddspend.llm.components import connected_components
from oddspend.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from oddspend.llm.shingle_groups import (
    Group,
    GroupMember,
    find_similar_pairs,
    shingle_sets,
)
from tests.conftest import LIMIT_PROFILES
from tests.llm.corpus import (
    awkward,
    documents,
    replace_random_words,
    prose,
    drop_null_ids,
)


def make_shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def compare_all_pairs(rows, width=5, percent=75) -> list[tuple]:
    shingles = {
        doc_id: make_shingles(text, width) for doc_id, text in drop_null_ids(rows)
    }
    component, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left_id, right_id in combinations(shingles, 2):
        if meets_jaccard_threshold(shingles[left_id], shingles[right_id], percent):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            min_root, max_root = sorted((component[left_id], component[right_id]))
            component = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), component[doc_id], link_counts[doc_id])
        for doc_id in shingles
    )


def make_near_duplicate_texts() -> list[str]:
    """Return shuffled duplicates, near-threshold variants, a long similarity chain, and texts sharing only a passage."""
    base = prose(1, 150)
    passage = prose(2, 70)
    chain = prose(3, 500).split()
    texts = [
        *[base] * 60,
        base.upper().replace(" ", "\n"),
        *(replace_random_words(base, seed, seed % 7) for seed in range(70)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 400, 10)),
        *(f"{passage} {prose(seed, seed % 30)}" for seed in range(100, 160)),
        *(prose(seed, 40) for seed in range(200, 230)),
        *["two words", "Two  WORDS", "two words more", "É", "é", "", None],
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("limits", "width", "percent", "group_members"),
    [("", 5, 75, 512), ("unbroadcast", 5, 75, 7), ("", 2, 50, 1)],
)
def test_clusters_match_all_pairs_comparison(
    spark, configure, limits, width, percent, group_members
):
    configure(LIMIT_PROFILES[limits])
    rows = awkward(make_near_duplicate_texts())
    result_df = near_duplicates(
        documents(spark, rows), SimilarityConfig(width, percent, group_members)
    )
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert sorted(result_df.collect()) == compare_all_pairs(rows, width, percent)


def test_skipping_link_counts_preserves_components_and_prunes_most_pairs(
    spark, monkeypatch
):
    def spy_open_groups(groups, pairs, percent, open_groups=join._open_groups):
        pair_counts.append(pairs.count())
        return open_groups(groups, pairs, percent)

    pair_counts = []
    variants = [replace_random_words(prose(7, 150), seed, 1) for seed in range(400)]
    monkeypatch.setattr(join, "_open_groups", spy_open_groups)
    rows = list(enumerate(variants + make_near_duplicate_texts()))
    result_df = near_duplicates(
        documents(spark, rows), SimilarityConfig(group_members=4), count_links=False
    )
    assert sorted(result_df.collect()) == [row[:3] for row in compare_all_pairs(rows)]
    assert sum(pair_counts) < math.comb(len(variants) // 4, 2) / 4


def test_deduplication_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(200)]
    long_text = prose(5, 90_000)
    rows = [
        (7, " ".join(words[:12])),
        (3, " ".join(words[:10])),
        (3, " ".join(words[:10])),
        (10, " ".join(words[100:200])),
        (11, " ".join(words[100:175])),
        (20, long_text),
        (21, replace_random_words(long_text, 1, 500)),
        (30, None),
        (31, None),
        (40, "one of two texts under the same id"),
        (40, "the other of them, which is not alike"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        3,
        10,
        11,
        20,
        30,
        31,
        40,
    ]


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


SETS = st.lists(
    st.sets(st.sampled_from("abcdefgh"), min_size=1), min_size=1, max_size=6
)


@given(SETS, SETS, st.integers(1, 100))
def test_group_bound_never_prunes_similar_pairs(left, right, percent):
    def make_group(word_sets, first_id):
        hashed_sets = shingle_sets(
            pa.array([" ".join(words) for words in word_sets]), 1
        )
        return Group.of(
            [
                GroupMember(doc_id, 1, shingles)
                for doc_id, shingles in enumerate(hashed_sets, first_id)
            ]
        )

    pairs = product(range(len(left)), range(len(right)))
    expected = {
        (i, j) for i, j in pairs if meets_jaccard_threshold(left[i], right[j], percent)
    }
    assert (
        set(
            zip(
                *find_similar_pairs(
                    make_group(left, 0), make_group(right, 100), percent
                )
            )
        )
        == expected
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (7, 7),
        (900, 900),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert dict(result_df.collect()) == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 500], 200
    )

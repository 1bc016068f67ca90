import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

from oddspend.llm.quality_rules import (
    allowed_failures,
    apply_quality_rules,
    text_signals,
)
from tests.llm.corpus import (
    awkward,
    documents,
    prose,
    with_clashing_columns,
    drop_null_ids,
)

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_signal_counts(text: str | None) -> tuple[int, ...]:
    text, word_pattern = text or "", r"[^\x20\x09-\x0d]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_labels_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, good boolean")
    )


def test_signals_match_reference_counts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "ab", "#", "😀", "\n", "\r\n", "\t", " ", "a b c\n"]
    rows = awkward(
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(500)
    )
    result_df = text_signals(documents(spark, rows)).select("doc_id", *SIGNALS)
    assert sorted(result_df.collect()) == sorted(
        (doc_id, *reference_signal_counts(text)) for doc_id, text in drop_null_ids(rows)
    )


def test_allowed_failures_match_exact_binomial(spark):
    rate = Fraction(1, 20)
    alpha = Fraction(1, 80)
    sample_sizes = [1, 85, 86, 200, 1000, 6000]
    expected = {}
    for n in sample_sizes:
        cdf = accumulate(
            comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n // 20 + 1)
        )
        expected[n] = sum(probability <= alpha for probability in cdf) - 1
    result_df = allowed_failures(
        spark.createDataFrame([(n,) for n in sample_sizes], "n long"),
        float(rate),
        float(alpha),
    )
    assert dict(result_df.collect()) == {n: k for n, k in expected.items() if k >= 0}


def test_calibrates_cutoffs_per_stratum_with_enough_labels(spark):
    """Good `code` has more symbols than bad `prose`, and `rare` has too few labels to calibrate cutoffs."""

    def make_text(seed, n_symbols):
        return prose(seed, 60) + " " + "#" * n_symbols

    cases = (
        [("prose", True, 0)] * 6
        + [("prose", False, 40)] * 6
        + [("code", True, 60), (None, True, 0)] * 2
    )
    cases += [("code", False, 400), (None, False, 40)]
    ground_truth = dict(
        enumerate(cases * 150 + [("rare", True, 0), ("rare", False, 400)] * 10)
    )
    rows = [
        (doc_id, make_text(doc_id, n_symbols + doc_id % 7), kind)
        for doc_id, (kind, _, n_symbols) in ground_truth.items()
    ]
    edge_cases = [
        (-1, None, "prose"),
        (-2, prose(1, 49), "prose"),
        (-3, "again and " * 50, "prose"),
        rows[0],
        (None, "x", ""),
    ]
    labels = [
        (doc_id, is_good)
        for doc_id, (_, is_good, _) in ground_truth.items()
        if doc_id >= 600
    ] + [(-1, True), (5, None)]
    actual = apply_quality_rules(
        documents(spark, rows + edge_cases, "kind"),
        make_labels_df(spark, labels),
        "kind",
    ).collect()

    assert len(actual) == len(drop_null_ids(rows + edge_cases))
    assert [(row.base_failed, row.kept) for row in actual if row.doc_id < 0] == [
        (True, False)
    ] * 3
    assert all(
        row.kept and row.cutoffs is None
        for row in actual
        if row.doc_id >= len(cases) * 150
    )
    for kind, is_good, _ in set(cases):
        held_out = [
            row
            for row in actual
            if 0 <= row.doc_id < 600 and ground_truth[row.doc_id][:2] == (kind, is_good)
        ]
        rejected = [row.broken_rules for row in held_out if not row.kept]
        assert (
            len(rejected) <= 0.05 * len(held_out)
            if is_good
            else rejected == [["symbols"]] * len(held_out)
        )


def test_applies_only_base_rules_without_labels(spark):
    docs_df = documents(
        spark, [(1, prose(1, 50) + "#" * 500, "a"), (2, "short", "a")], "kind"
    )
    result_df = apply_quality_rules(docs_df, make_labels_df(spark, []), "kind")
    assert sorted(result_df.select("doc_id", "kept").collect()) == [
        (1, True),
        (2, False),
    ]
    assert (
        apply_quality_rules(
            docs_df.limit(0), make_labels_df(spark, [(1, True)]), "kind"
        ).count()
        == 0
    )

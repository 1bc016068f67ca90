"""Tests for PII detection and redaction. All addresses, numbers and codes in this file are synthetic."""

import random
import re

import pytest

from oddspend.llm.personal_data import find_personal_data, redact_personal_data
from tests.conftest import LIMIT_PROFILES
from tests.llm.corpus import awkward, documents, drop_null_ids

CARD_NUMBER = "4111111111111111"


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"a_.@+-() \né😀1",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2.3.4",
        CARD_NUMBER,
        "4111 ",
        "+1 (555) 010-0199",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "300.1.2.3.4",
        "9" * 30 + ".1.1.1",
        "😀 x@y.zz, " * 300,
    ]
    rows = awkward(texts)
    actual = find_personal_data(documents(spark, rows)).collect()
    expected = [(doc_id, rule_spans(text)) for doc_id, text in drop_null_ids(rows)]
    assert sorted(
        (row.doc_id, list(map(tuple, row.rule_spans))) for row in actual
    ) == sorted(expected)


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    runs = [
        "a" * 300_000,
        "1 " * 150_000,
        "1" * 300_000,
        "+1" + "-" * 300_000,
        "1.." * 100_000,
    ]
    rows = [
        *enumerate(f"{run}; x@y.zz" for run in runs),
        (9, "x@" + "b." * 100_000 + "c"),
    ]
    for row in find_personal_data(documents(spark, rows)).collect():
        assert [(span.kind, span.end) for span in row.rule_spans] == [
            ("email", len(dict(rows)[row.doc_id]))
        ]


@pytest.mark.parametrize("limits", ["", "unbroadcast"])
def test_bootstrapping_iteratively_learns_identifiers_from_seed_contexts(
    spark, configure, limits
):
    configure(LIMIT_PROFILES[limits])
    usernames = [f"user{i}x{i}" for i in range(10, 28)]
    texts = [
        *(f"contact: p{i}@example.com" for i in range(150)),
        *(f"contact: {username}" for username in usernames),
        *(f"login {username}" for username in usernames),
        "login ghost77x",
        *(f"order 2025-01-{i}" for i in range(10, 30)),
        *(f"order p{i}@example.com" for i in range(5)),
        *["copied p1@example.com"] * 50,
        "copied item123456",
    ]
    actual = find_personal_data(documents(spark, enumerate(texts))).collect()
    learned_identifiers = [
        texts[row.doc_id][span.start : span.end]
        for row in actual
        for span in row.learned_spans
    ]
    assert sorted(learned_identifiers) == sorted([*usernames, *usernames, "ghost77x"])


def test_bootstrapping_from_custom_seeds(spark):
    texts = [f"badge EMP-{i}" for i in range(1000, 1010)]
    seeds_df = spark.createDataFrame(
        [(text[6:],) for text in texts[1:]] + [(None,)], "value string"
    )
    actual = find_personal_data(documents(spark, enumerate(texts)), seeds_df).collect()
    assert [row.learned_spans for row in actual] == [[("identifier", 6, 14)]] * 10


def test_redaction_replaces_only_detected_spans(spark):
    cases = {
        "x@y.zz": "[EMAIL]",
        f"😀 {CARD_NUMBER}, 10.0.0.1 or +1 (555) 010-0199.": "😀 [CARD], [IP] or [PHONE].",
        "to 10.0.0.1@example.com and root@10.0.0.2 now": "to [EMAIL] and [EMAIL] now",
        f"run on +1 (555) 010-0199 {CARD_NUMBER} here": "run on [IDENTIFIER] [IDENTIFIER] here",
        "+1 (555) 010-0199 10.200.30.100": "[IDENTIFIER] [IP]",
        "version 2.0 of 1999, at 100%s": "version 2.0 of 1999, at 100%s",
        "a@b.cc, " * 2000: "[EMAIL], " * 2000,
        "\ufeff x@y.zz\ufeff\ufffe\x00 x@y.zz\ufeff": "\ufeff [EMAIL]\ufeff\ufffe\x00 [EMAIL]\ufeff",
        "": "",
        None: None,
    }
    rows = [*enumerate(cases), (0, "x@y.zz"), (1, "x@y.zz")]
    docs_df = documents(spark, rows)
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [(doc_id, cases[text]) for doc_id, text in rows]
    assert sorted(map(repr, (row[:2] for row in redacted_df.collect()))) == sorted(
        map(repr, expected)
    )


def test_redacts_long_address_list_in_single_document(spark):
    lines = [f"write to p{i}@example.com" for i in range(60_000)] + [
        "write to ghost77x"
    ]
    (row,) = redact_personal_data(documents(spark, [(1, "\n".join(lines))])).collect()
    assert row.text.split("\n") == ["write to [EMAIL]"] * 60_000 + [
        "write to [IDENTIFIER]"
    ]


def test_empty_input(spark):
    assert redact_personal_data(documents(spark, [])).count() == 0

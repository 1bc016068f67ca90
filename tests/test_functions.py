"""Unit tests for column expressions. All replies and corrupted texts in this file are synthetic."""

import json
import random
from datetime import date, datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oddspend.functions import replies
from oddspend.functions.product_lists import list_source, parse_product_list
from oddspend.functions.prompts import DEFAULT_TEMPLATE, render_prompt
from oddspend.functions.times import utc_day, utc_month, utc_quarter
from oddspend.functions.vectors import vector_validation_error
from tests import awkward
from tests import brute_force as brute


def evaluate_expression(spark, expression, **columns) -> list:
    df = spark.createDataFrame(pa.table(columns))
    return df.select(expression).toArrow()[0].to_pylist()


def make_fuzzed_replies() -> list[str]:
    """Return valid JSON replies, each followed by a copy with up to one character deleted, inserted or replaced."""
    rng = random.Random(3)
    values = [
        0,
        1,
        2,
        1.0,
        True,
        False,
        None,
        "",
        "1",
        "True",
        '["x"]',
        'a": "b',
        "\\",
        "é\n",
        [],
        ["x", 1, None],
        {},
    ]
    texts = []
    for _ in range(400):
        keys = rng.sample(
            ["outliers", "is_outlier", "reason", "Reason"], rng.randrange(5)
        )
        text = json.dumps(
            {key: rng.choice(values) for key in keys}, indent=rng.choice([None, 1])
        )
        position = rng.randrange(len(text) + 1)
        texts += [
            text,
            text[:position]
            + rng.choice([*"{}[]\"',:\\ 0x\n", ""])
            + text[position + rng.randrange(2) :],
        ]
    return texts


def test_parse_reply_matches_strict_json_parser(spark):
    texts = awkward.REPLIES + make_fuzzed_replies()
    for text, reply in zip(
        texts, evaluate_expression(spark, replies.parse_reply("text"), text=texts)
    ):
        if brute.parse_reply_object(text) is None:
            assert reply is None, text
        else:
            assert list(reply.values()) == list(brute.read_reply(text).values()), text


def test_extract_outlier_items_keeps_only_strings(spark):
    texts = awkward.REPLIES + make_fuzzed_replies()
    for text, actual in zip(
        texts,
        evaluate_expression(spark, replies.extract_outlier_items("text"), text=texts),
    ):
        items = (brute.parse_reply_object(text) or {}).get("outliers")
        assert actual == (
            [item for item in items if isinstance(item, str)]
            if isinstance(items, list)
            else None
        ), text


def test_schema_violations(spark):
    cases = {
        '{"outliers": [], "reason": ""}': [],
        '{"outliers": ["a"], "is_outlier": 1.0, "reason": "r", "more": 1}': [],
        '{"outliers": ["a"], "is_outlier": true, "reason": "r"}': ["is_outlier_value"],
        '{"outliers": ["a"], "is_outlier": "0", "reason": "r"}': ["is_outlier_value"],
        '{"outliers": [], "is_outlier": 1, "reason": null}': [
            "reason_type",
            "contradiction",
        ],
        '{"outliers": [7], "is_outlier": 0, "reason": "r"}': [
            "outliers_type",
            "contradiction",
        ],
        '{"outliers": "[]", "is_outlier": 1, "reason": "r"}': ["outliers_type"],
        '{"OUTLIERS": []}': ["outliers_missing", "reason_missing"],
        '{"outliers": [], "reason": ""} Thanks!': ["not_json_object"],
        None: ["not_json_object"],
    }
    assert evaluate_expression(
        spark, replies.schema_violations("text"), text=list(cases)
    ) == list(cases.values())


def test_product_lists_are_parsed_without_executing_code(spark):
    cases = {
        "[]": [],
        """ ["a", 'it\\'s', "\\u00e9", 'a'] """: ["a", "it's", "é", "a"],
        "[print('run')]": None,
        '["a", 1]': None,
        '["a"] * 2': None,
        '["a"': None,
    }
    columns = {
        "products": pa.nulls(len(cases), pa.list_(pa.string())),
        "products_text": list(cases),
    }
    assert evaluate_expression(spark, parse_product_list(), **columns) == list(
        cases.values()
    )
    assert (
        evaluate_expression(spark, list_source(), **columns)
        == ["text"] * 2 + ["unreadable"] * 4
    )


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, "{{products}} {{{products}}} $1 \\ {products}", ""]
)
def test_render_prompt_matches_str_format(spark, template):
    product_lists = [[], ["a"], ["{products}", "{{", "$0 \\1", "two\nlines"]]
    prompts = evaluate_expression(
        spark, render_prompt(template), products=[*product_lists, None]
    )
    assert prompts == [
        *(template.format(products="\n".join(items)) for items in product_lists),
        None,
    ]


def test_vector_validation_errors(spark):
    errors = evaluate_expression(
        spark,
        vector_validation_error("vector"),
        vector=[[0.0] * 64, *awkward.BAD_VECTORS],
    )
    assert errors == [
        None,
        "no_vector",
        *["wrong_length"] * 3,
        *["not_finite"] * 3,
        *["null_value"] * 2,
    ]


def test_periods_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2025, 4, 1, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc),
    ]
    assert evaluate_expression(spark, utc_day("at"), at=timestamps) == [
        date(2025, 4, 1),
        date(1969, 12, 31),
    ]
    assert evaluate_expression(spark, utc_month("at"), at=timestamps) == [
        "2025-04",
        "1969-12",
    ]
    assert evaluate_expression(spark, utc_quarter("at"), at=timestamps) == [
        date(2025, 4, 1),
        date(1969, 10, 1),
    ]


def test_numbers_in_string_fields_preserve_original_text(spark):
    # Synthetic reply that deliberately violates the schema.
    reply = '{"outliers": [1e400, 0.12345678901234567890123, -0, "1.5", 7, [2]], "is_outlier": 1e0, "reason": 2.50}'
    (parsed,) = spark.range(1).select(replies.parse_reply(F.lit(reply))).first()
    assert parsed == (
        1,
        "2.50",
        ["1e400", "0.12345678901234567890123", "-0", "1.5", "7", "[2]"],
    )

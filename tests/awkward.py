"""Small tables of edge cases. All names, replies and malformed texts are synthetic test data."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddspend.functions.prompts import DEFAULT_RESPONSE_FORMAT
from oddspend.sources.schemas import SCHEMAS

HOT_VENDOR = "Hot Cable Works"
OCTOBER = datetime(2025, 10, 1, tzinfo=timezone.utc)

# Vendor name -> (order line count, distinct product count).
VENDORS = {
    HOT_VENDOR: (260, 150),
    "Mid Meters": (130, 80),
    "Café Poles": (40, 25),
    "Café Poles": (24, 20),
    "MID METERS": (12, 12),
    " Mid Meters ": (9, 8),
    "": (15, 9),
    "￮ Fuses": (8, 8),
    "\U0001f50c Plugs": (7, 7),
    "Under_score": (6, 5),
    "Monotone": (70, 1),
    "Two Kinds": (45, 2),
    "Three Kinds": (20, 3),
    "Four Lines": (4, 4),
    "Pair": (2, 2),
    "Lone": (1, 1),
    None: (10, 6),
}

ODD_PRODUCTS = [
    None,
    "",
    " Ukulele ",
    "UKULELE",
    "Ukulele",
    "{products} {{x}} $1 \\n",
    'He said "5\' pole"',
    "two\nlines",
    "K-clamp İ",
    "\U0001f50c plug",
    "￮ ring",
    "!!!",
    "long " * 1000,
    "x" * 2000,
    "y" * 999,
    "z" * 1000,
]

BAD_VECTORS = [
    None,
    [],
    [0.5] * 63,
    [0.5] * 65,
    [math.nan] + [0.5] * 63,
    [0.5] * 63 + [math.inf],
    [-math.inf] + [0.5] * 63,
    [0.5] * 63 + [None],
    [math.nan, None] + [0.5] * 62,
]

REPLIES = [
    *(
        f'{{"outliers": {items}, "is_outlier": {flag}, "reason": "see \\"list\\"\\n\\u00e9"}}'
        for items in (
            "[]",
            '["Ukulele", " ukulele", "Ukulele", "part 3", "PART 7", "", "Ghost"]',
        )
        for flag in '1 1.0 1.00 1e0 true "1" "1.0" "TRUE" "1.00" 0 0.0 -0.0 false "False" 2 null "yes" [1]'.split()
    ),
    '\t\r\n {"outliers": ["part 1"], "is_outlier": 1, "reason": ""} \n',
    "{}",
    '{"OUTLIERS": ["part 1"], "IS_OUTLIER": 1}',
    '{"outliers": [null, 3, 2.5, true, "3"], "is_outlier": 1, "reason": 5}',
    '{"outliers": "[\\"part 1\\"]", "is_outlier": 1, "reason": null}',
    '{"outliers": null, "reason": false, "more": {"is_outlier": 1}}',
    '{"is_outlier": 0, "outliers": ["first"], "is_outlier": 1, "outliers": ["last"], "reason": "a", "reason": "b"}',
    '{"outliers": ["first"], "outliers": 7, "is\\u005foutlier": 1, "reason": "x\\": \\"y"}',
    '```json\n{"outliers": [], "is_outlier": 1}\n```',
    ' ```JSON {"is_outlier": "no"}``` \n',
    "```\nnot json\n```",
    "``````",
    "`````",
    '```{"is_outlier": 1}``` and more',
    "{'is_outlier': 1}",
    '[{"is_outlier": 1}]',
    '{"is_outlier": 1} Hope that helps.',
    '{"is_outlier": 1}]',
    '{"is_outlier": 1}, {"is_outlier": 0}',
    '{"is_outlier": 1,}',
    '{"is_outlier": NaN}',
    '{"is_outlier": 1, "reason": "cut o',
    "Error: nothing",
    "null",
    "",
    None,
]

LIST_TEXTS = [
    "[]",
    ' [\n "part 1" ,\t"Ukulele"\r]\n',
    """['it\\'s', "it's", 'say "hi"', "it\\'s", '\\u00e9\\n\\\\', '', "\\ud83d\\udd0c", '], [']""",
    "['raw\nnewline']",
    json.dumps([f"part {number}" for number in range(3000)]),
    '["part 1",]',
    '["part 1", 2]',
    '["part 1", null]',
    '["part 1"] + more',
    '["cut o',
    '"part 1", "part 2"',
    '["bad \\x41 escape"]',
    '[["nested"]]',
    "[len('code')]",
    "",
    None,
]


def build_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    normal = np.random.default_rng(5).normal
    centroids, vectors = normal(size=(6, 64)), {}

    def random_timestamp(year: int = 2025) -> datetime:
        day = datetime(year, rng.choice([1, 4, 9, 10, 12]), 1, tzinfo=timezone.utc)
        return day + timedelta(microseconds=rng.choice([-1, 0, 0, 3_600_000_000]))

    def get_vector(vendor: str | None, product: str | None) -> list[float]:
        if (vendor, product) not in vectors:
            values = (centroids[len(vectors) % 6] + normal(size=64)) / 11
            values[5] = 0.1
            vectors[vendor, product] = values.tolist()
        return vectors[vendor, product]

    def make_line(
        line_id: int, vendor: str | None, product: str | None, year: int
    ) -> dict:
        return {
            "line_id": line_id,
            "order_id": line_id // 2,
            "vendor_name": vendor,
            "psg_description": product,
            "cost_centre": rng.choice(["CC-1", "CC-1", "CC-2", "", "unknown", None]),
            "amount": rng.choice(
                [None, Decimal("0"), Decimal("-5.25"), Decimal("999999999999.99")]
            ),
            "ordered_at": rng.choice(
                [None, random_timestamp(year), random_timestamp(year)]
            ),
        }

    def make_purchases(product_offset: int) -> list[tuple]:
        names = [f"part {number} " * (1 + number % 9 * 2) for number in range(300)]
        names[:8] = [f"part {number}" for number in range(8)]
        names[8:8] = ODD_PRODUCTS
        rows = [
            (vendor, names[product_offset + number % product_count])
            for vendor, (line_count, product_count) in VENDORS.items()
            for number in range(line_count)
        ]
        return rng.sample(rows, len(rows))

    history = [(*pair, get_vector(*pair)) for pair in make_purchases(0)]
    history += [
        (vendor, "Ukulele", bad)
        for vendor in (HOT_VENDOR, "Lone", "All Broken", None)
        for bad in BAD_VECTORS
    ]
    history += [
        ("Nameless Goods", None, get_vector("Nameless Goods", str(number)))
        for number in range(6)
    ]
    history += [("Signed Zero", "nothing", [zero] * 64) for zero in (0.0, -0.0)] + [
        (HOT_VENDOR, None, [0.0] * 64)
    ]
    embedded = [
        make_line(i - 3, *row[:2], 2024) | {"embedding_output": row[2]}
        for i, row in enumerate(history)
    ]
    embedded[0]["cost_centre"] = "CC-alone"

    pairs = [
        *make_purchases(1),
        ("Newcomer", "part 1"),
        ("Newcomer", None),
        ("Silent", None),
        ("Under", "score_part 1"),
    ]
    pairs += [("", ""), ("All Broken", "part 1")]
    orders = [
        make_line(5000 + i, *pair, 2025) | {"loaded_at": random_timestamp()}
        for i, pair in enumerate(pairs)
    ]
    orders += (
        rng.sample(orders, 20)
        + [next(row for row in orders if row["vendor_name"] == HOT_VENDOR)] * 60
    )

    calls = []
    for vendor, product in dict.fromkeys([*pairs, (HOT_VENDOR, "Ukulele")]):
        if vendor is not None and product is not None:
            vector = get_vector(vendor, product)
            candidates = [vector] * 5 + [
                [value + 0.01 for value in vector],
                rng.choice(BAD_VECTORS),
                None,
            ]
            sampled = rng.sample(candidates, rng.choice([0, 1, 2, 3]))
            calls += [(f"{vendor}_{product}", embedding) for embedding in sampled]
    calls += [("zero only", [0.0] * 64), ("", get_vector("", "blank"))]
    embedding_replies = [
        {
            "call_id": call_id,
            "called_at": random_timestamp(),
            "input_text": text,
            "embedding": embedding,
            "error": f"failure {call_id}" if embedding is None else None,
        }
        for call_id, (text, embedding) in enumerate(calls)
    ]

    changes = []
    edits = [
        {},
        {},
        {"psg_description": "part 2"},
        {"vendor_name": "Two Kinds"},
        {"vendor_name": None},
    ]
    targets = [
        row
        for row in embedded
        if row["vendor_name"] in (HOT_VENDOR, "Pair", "Lone", "Four Lines", "", None)
    ]
    for row in rng.choices(targets, k=90) + targets[-30:] + orders[:6]:
        edit = rng.choice(edits)
        op = rng.choice(["insert", "update", "update", "delete"])
        payload = (
            {"line_id": row["line_id"], "order_id": 1}
            if op == "delete"
            else row | edit | {"amount": None}
        )
        changes.append(
            payload
            | {"change_id": len(changes), "op": op, "changed_at": random_timestamp()}
        )

    audits = [
        {
            "audit_id": audit_id,
            "line_id": rng.randrange(-3, len(embedded) + 20),
            "audited_at": random_timestamp(),
            "ground_truth": rng.choice([0, 0, 0, 1, 1, None, 7]),
        }
        for audit_id in range(150)
    ]

    vendors = [*VENDORS, "Nameless Goods", "Never Bought From", *[HOT_VENDOR] * 8]
    arrays = [
        [],
        [None],
        ["part 1", None, "part 1", "ukulele "],
        ODD_PRODUCTS,
        ["part 3", "part 7", "Ukulele"],
    ]
    inputs = [(None, text) for text in LIST_TEXTS] + [
        (array, text) for array in arrays for text in (None, '["x"]')
    ]
    requests = [
        {
            "request_id": request_id,
            "vendor": rng.choice(vendors),
            "submitted_at": random_timestamp(),
        }
        | {"products": array, "products_text": text}
        for request_id, (array, text) in enumerate(inputs * 2)
    ]

    replies = []
    for response in REPLIES * 5:
        request = rng.choice(
            [
                *requests[:-3],
                *[requests[18]] * 25,
                {"request_id": 999, "submitted_at": OCTOBER},
            ]
        )
        latency_us = rng.choice(
            [-1, 0, 1_999_999, 900_000_000, 900_000_001, 4_000_000_000]
        )
        replies.append(
            {
                "call_id": len(replies) * 37 % 1009,
                "request_id": request["request_id"],
                "vendor": rng.choice(vendors),
                "model_version": rng.choice(["1", "1", "1", "2", "10"]),
                "called_at": request["submitted_at"]
                + timedelta(microseconds=latency_us),
                "response": response,
                "error": rng.choice([None] * 8 + ["timed out", ""]),
            }
        )
    latest_call = {
        "model_version": "1",
        "called_at": OCTOBER + timedelta(days=90),
        "error": None,
    }
    replies.append(
        replies[0]
        | latest_call
        | {"call_id": 2000, "vendor": HOT_VENDOR, "response": REPLIES[18]}
    )

    cases = []
    for case_id in range(90):
        products = rng.choice(
            [None, *arrays, ["PART 3", "ukulele", "Part 7", "part 7"]]
        )
        ground_truth = int("ukulele" in str(products).lower())
        label = {
            "products": products,
            "ground_truth": rng.choice([ground_truth] * 8 + [None, 2]),
        }
        cases.append(
            label
            | {
                "case_id": case_id,
                "vendor": rng.choice(vendors),
                "labelled_at": random_timestamp(),
            }
        )

    templates = {
        "1": '{{"a": 1}} $0 %s\n{products}',
        "2": "{{products}} {{{products}}} {x} } {products}",
        "3": "",
    }
    models = [
        {
            "model_version": version,
            "model_name": f"chat-{version}",
            "max_tokens": 500,
            "prompt_template": template,
            "response_format": json.dumps(
                json.loads(DEFAULT_RESPONSE_FORMAT), indent=1
            ),
        }
        for version, template in templates.items()
    ]
    batch_replies = [
        reply
        | {
            "batch_no": rng.choice([1, 1, 1, 2, 3, 4, 5, 99]),
            "vendor": reply["vendor"] or "Silent",
        }
        for reply in replies
    ]
    return {
        "purchase_orders": orders,
        "embedded_orders": embedded,
        "order_changes": changes + changes[:9],
        "embedding_replies": embedding_replies,
        "line_audits": audits,
        "judge_requests": requests,
        "judge_replies": replies + replies[:30],
        "judge_batch_replies": batch_replies + batch_replies[:30],
        "labelled_vendors": cases,
        "judge_models": models,
    }


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)

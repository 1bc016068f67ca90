"""Test jobs on small synthetic tables against hand-calculated results."""

from datetime import date, datetime, timezone

import pytest

from oddspend.jobs import discover_jobs
from tests import awkward

OUTLIER_REPLY = (
    '{"outliers": ["Ukulele", " POLE", "Kite"], "is_outlier": 1, "reason": "toys"}'
)
KITE_OUTLIER_REPLY = '{"outliers": ["kite"], "is_outlier": true, "reason": "a toy"}'
NO_OUTLIER_REPLY = '{"outliers": [], "is_outlier": 0, "reason": "fine"}'


def month(month_number: int) -> datetime:
    return datetime(2025, month_number, 1, tzinfo=timezone.utc)


def vector(x: float, y: float = 0.0) -> list[float]:
    return [x, y] + [0.0] * 62


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    "judge_models": table(
        "model_version model_name max_tokens prompt_template response_format",
        ("1", "old", 500, "{products}", "{}"),
        ("2", "new", 500, "{products}", "{}"),
    ),
    "judge_requests": table(
        "request_id vendor products",
        (1, "A", ["Ukulele", "pole"]),
        (2, "B", ["kite"]),
        (3, "C", []),
        (4, None, []),
    ),
    "judge_replies": table(
        "call_id request_id vendor model_version called_at response error",
        (1, 1, "A", "1", month(1), NO_OUTLIER_REPLY, None),
        (2, 1, "A", "1", month(2), OUTLIER_REPLY, None),
        (2, 1, "A", "1", month(2), OUTLIER_REPLY, None),
        (3, 1, "A", "2", month(2), NO_OUTLIER_REPLY, None),
        (4, 2, "B", "1", month(1), KITE_OUTLIER_REPLY, None),
        (5, 2, "B", "1", month(2), None, "timed out"),
        (6, 2, "B", "2", month(2), KITE_OUTLIER_REPLY, None),
        (7, 3, "C", "1", month(1), "Sorry?", None),
    ),
    "labelled_vendors": table(
        "case_id vendor products ground_truth",
        (1, "A", ["pole"], 0),
        (2, "B", ["kite", None], 1),
        (3, "C", ["x"], 1),
        (4, "C", [], 0),
        (5, None, ["x"], 2),
    ),
    "purchase_orders": table(
        "line_id vendor_name psg_description",
        *[(1, "A", "wire")] * 2,
        (2, "A", "wire"),
        (3, "A", "pole"),
        (4, "B", "kite"),
        (5, "B", None),
    ),
    "embedding_replies": table(
        "call_id called_at input_text embedding error",
        (1, month(1), "A_pole", vector(0), None),
        (2, month(2), "A_pole", vector(0), None),
        (3, month(2), "A_pole", vector(3, 4), None),
        (4, month(1), "A_wire", [1.0], None),
        (5, month(2), "A_wire", None, "overloaded"),
    ),
    "embedded_orders": table(
        "line_id vendor_name ordered_at embedding_output",
        (1, "Acme", month(1), vector(0)),
        (2, "Acme", month(3), vector(2)),
        (3, "Acme", month(8), vector(4, 4)),
        (4, " ACME", None, vector(9)),
    ),
}

EXPECTED = {
    "judge_product_lists": [
        (1, "A", "old", OUTLIER_REPLY, 1),
        (2, "B", "old", "Error: timed out", None),
        (3, "C", "old", "Error: unreadable reply", None),
        (4, None, "old", "Error: no reply", None),
    ],
    "compare_judge_versions": [
        ("1", "old", 2, 1, 1, 0, 0, 0.5, 2 / 3, False),
        ("2", "new", 2, 1, 0, 1, 0, 1, 1, True),
    ],
    "judge_version_agreement": [("1", "2", 2, 0, 1, 0.5)],
    "majority_verdicts": [(1, "1", 2, 1, 0, False)],
    "ungrounded_outliers": [(2, " POLE", 1, "1", True), (2, "Kite", 1, "1", False)],
    "most_named_outliers": [("kite", 1, 2), ("pole", 2, 1), ("ukulele", 3, 1)],
    "validate_labelled_cases": [
        (2, "null_item", "B"),
        (3, "conflicting_label", "C"),
        (3, "repeated_vendor", "C"),
        (4, "conflicting_label", "C"),
        (4, "no_products", "C"),
        (4, "repeated_vendor", "C"),
        (5, "bad_label", None),
        (5, "no_vendor", None),
    ],
    "pending_embedding_texts": [("A_wire", 2, 2, "overloaded"), ("B_kite", 1, 0, None)],
    "vendor_drift": [
        ("Acme", date(2025, 1, 1), 2, None, None),
        ("Acme", date(2025, 7, 1), 1, date(2025, 1, 1), 5),
    ],
    "vendor_name_variants": [(" ACME", 1, "Acme", 3)],
    "embedding_model_drift": [("2025-02", 2, 1, 2.5, 5)],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_calculated_results(spark, tmp_path, job):
    assert (
        sorted(
            discover_jobs()[job](
                spark, awkward.write_tables(tmp_path, TABLES)
            ).collect()
        )
        == EXPECTED[job]
    )

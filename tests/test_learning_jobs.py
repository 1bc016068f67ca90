"""Test the training jobs for held-out accuracy, data leakage and invariance to input formatting."""

import numpy as np
import pytest
from pytest import approx

from oddspend.plans import learning
from tests import awkward
from tests import brute_force as brute
from tests.awkward import OCTOBER
from tests.compare import assert_rows_equal, collect_rows


def check_classifier(result, labels: dict, id_col: str):
    """Check a classifier's train/test split, predictions and AUC. `labels` maps row IDs to (label, timestamp) or None."""
    rows = collect_rows(result)
    expected_roles = {
        row_id: (
            "unlabelled" if label is None else "train" if label[1] < OCTOBER else "test"
        )
        for row_id, label in labels.items()
    }
    assert sorted((row[id_col], row["role"]) for row in rows) == sorted(
        expected_roles.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["model_prediction"] == (row["score"] >= 0.5)
        for row in rows
    )
    by_role = brute.group_rows(rows, "role")
    min_auc_by_role = {
        "train": 0.8,
        "test": 0.85 if len(by_role.get("train", [])) >= 1000 else 0,
    }
    for role, min_auc in min_auc_by_role.items():
        scores = (
            [
                row["score"]
                for row in by_role.get(role, [])
                if labels[row[id_col]][0] == label
            ]
            for label in (1, 0)
        )
        auc = brute.auc(*scores)
        assert auc is None or auc >= min_auc


@pytest.mark.also_on("sf0.1")
def test_learn_vendor_judge(spark, data):
    labels = {
        case["case_id"]: (
            (case["ground_truth"], case["labelled_at"])
            if case["ground_truth"] in (0, 1)
            else None
        )
        for case in data.labelled_vendors
    }
    check_classifier(learning.learn_vendor_judge(spark, data.folder), labels, "case_id")


@pytest.mark.also_on("sf0.1")
def test_learn_line_classifier(spark, data):
    audits = {
        line_id: (audit["ground_truth"], audit["audited_at"])
        for line_id, audit in data.audits.items()
    }
    valid_line_ids = [
        line["line_id"]
        for line in data.embedded_orders
        if brute.usable(line["embedding_output"])
    ]
    labels = {line_id: audits.get(line_id) for line_id in valid_line_ids}
    check_classifier(
        learning.learn_line_classifier(spark, data.folder), labels, "line_id"
    )


@pytest.mark.also_on("sf0.01")
def test_learn_text_embedder(spark, data):
    calls_by_text = brute.group_rows(data.embedding_replies, "input_text")
    rows = collect_rows(learning.learn_text_embedder(spark, data.folder))
    assert sorted(row["input_text"] for row in rows) == sorted(calls_by_text)
    for row in rows:
        assert brute.usable(row["predicted"]) and any(row["predicted"])
        valid_calls = (
            call
            for call in calls_by_text[row["input_text"]]
            if brute.usable(call["embedding"])
        )
        nonzero_calls = [call for call in valid_calls if any(call["embedding"])]
        first = min(
            nonzero_calls,
            key=lambda call: (call["called_at"], call["call_id"]),
            default=None,
        )
        if first is None:
            assert (row["role"], row["cosine"]) == ("unanswered", None)
        else:
            predicted, target = (
                vector / np.linalg.norm(vector)
                for vector in (row["predicted"], first["embedding"])
            )
            assert row["role"] == ("train" if first["called_at"] < OCTOBER else "test")
            assert row["cosine"] == approx(predicted @ target)
    by_role = brute.group_rows(rows, "role")
    if len(by_role.get("train", [])) >= 1000:
        assert np.mean([row["cosine"] for row in by_role["test"]]) >= 0.85


@pytest.mark.parametrize(
    "job, outputs",
    [
        (learning.learn_vendor_judge, ["case_id", "score"]),
        (learning.learn_line_classifier, ["line_id", "score"]),
        (learning.learn_text_embedder, ["input_text", "predicted"]),
    ],
)
def test_predictions_ignore_test_labels_vendor_names_and_product_formatting(
    spark, dataset, tmp_path, job, outputs
):
    tables = awkward.build_tables()
    for row in tables["labelled_vendors"] + tables["line_audits"]:
        if row.get("labelled_at", row.get("audited_at")) >= OCTOBER and row[
            "ground_truth"
        ] in (0, 1):
            row["ground_truth"] = 1 - row["ground_truth"]
    for case in tables["labelled_vendors"]:
        uppercased = [
            item.encode().upper().decode()
            for item in case["products"] or []
            if item is not None
        ]
        case.update(vendor="Anyone", products=2 * uppercased[::-1])
    for call in tables["embedding_replies"]:
        if call["called_at"] >= OCTOBER and call["embedding"]:
            call["embedding"] = call["embedding"][::-1]
    modified_folder = awkward.write_tables(tmp_path, tables)
    assert_rows_equal(
        job(spark, modified_folder).select(outputs),
        collect_rows(job(spark, dataset("awkward").folder)),
    )

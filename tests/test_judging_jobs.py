"""Test the judging and evaluation jobs against plain Python reference implementations."""

import json
from collections import Counter
from itertools import compress
from operator import itemgetter

import numpy as np
import pytest
from pytest import approx

from oddspend.plans import (
    corrections,
    end_to_end,
    evaluation,
    judging,
    learning,
    replies,
    requests,
)
from tests import brute_force as brute
from tests.awkward import OCTOBER
from tests.brute_force import group_rows, distinct_products, ratio, read_reply
from tests.compare import assert_rows_equal, collect_rows, run_statement


def flagged_product_lists(scored):
    product_lists = [
        {
            "vendor": vendor,
            "line_count": len(lines),
            "flagged_lines": sum(line["is_anomaly"] for line in lines),
            "products": distinct_products(lines),
            "product_count": len(distinct_products(lines)),
        }
        for vendor, lines in sorted(group_rows(scored, "vendor_name").items())
    ]
    return [row for row in product_lists if row["flagged_lines"]]


def exclusive_products(orders):
    product_lists = {
        vendor: distinct_products(lines)
        for vendor, lines in group_rows(orders, "vendor_name").items()
    }
    product_lists.pop(None, None)
    vendor_counts = Counter(
        product for products in product_lists.values() for product in products
    )
    return {
        vendor: [product for product in products if vendor_counts[product] == 1]
        for vendor, products in product_lists.items()
    }


def split_into_batches(products, max_length=2000):
    batches = []
    for product in products:
        if not batches or len("\n".join([*batches[-1], product])) > max_length:
            batches.append([])
        batches[-1].append(product)
    return batches


def test_judge_candidates(spark, data):
    assert_rows_equal(
        requests.judge_candidates(spark, data.folder),
        flagged_product_lists(data.scored),
    )


def test_judge_trial_batch(spark, data):
    expected = [
        row | {"batch_position": position}
        for position, row in enumerate(flagged_product_lists(data.scored)[:9], 1)
    ]
    assert_rows_equal(requests.judge_trial_batch(spark, data.folder, size=9), expected)


def test_build_chat_requests(spark, data):
    prompts = [
        row
        for row in run_statement("render_prompts", data.folder).to_pylist()
        if row["model_version"] == "1"
    ]
    model = next(
        (row for row in data.judge_models if row["model_version"] == "1"), None
    )
    rows = collect_rows(requests.build_chat_requests(spark, data.folder))
    for row in rows:
        assert "\n" not in row["body"]
        assert json.loads(row.pop("body")) == {
            "model": model["model_name"],
            "messages": [{"role": "user", "content": row["content"]}],
            "response_format": json.loads(model["response_format"]),
            "max_tokens": model["max_tokens"],
        }
    assert_rows_equal(
        rows, [model | row | {"content": row["prompt"]} for row in prompts]
    )


def test_judge_flagged_vendors(spark, data):
    expected = [
        row
        | read_reply(data.responses.get(row["vendor"]))
        | {"output_vendor": row["vendor"] if row["vendor"] in data.responses else None}
        for row in flagged_product_lists(data.scored)
    ]
    assert_rows_equal(judging.judge_flagged_vendors(spark, data.folder), expected)


def test_judge_vendors_offline(spark, data):
    rows = collect_rows(judging.judge_vendors_offline(spark, data.folder))
    expected = []
    for row in rows:
        response = row.pop("response")
        reply = read_reply(response)
        assert response.startswith("Error: ") if row["failed"] else reply["reason"]
        assert (reply["is_outlier"], reply["outlier_item"]) == (
            row["is_outlier"],
            row["outlier_item"],
        )
    lines_by_vendor = group_rows(data.purchase_orders, "vendor_name")
    for vendor, items in exclusive_products(data.purchase_orders).items():
        count = len(distinct_products(lines_by_vendor[vendor]))
        verdict = (
            {"is_outlier": int(bool(items)), "outlier_item": items}
            if count
            else read_reply(None)
        )
        expected.append(
            {"vendor": vendor, "product_count": count, "failed": not count} | verdict
        )
    assert_rows_equal(rows, expected)


def logged_batch_verdict(data, vendor, products):
    calls = (
        call
        for call in data.judge_batch_replies
        if call["model_version"] == "1" and call["error"] is None
    )
    latest = brute.latest_by_key(
        (call for call in calls if call["vendor"] == vendor),
        "batch_no",
        "called_at",
        "call_id",
    )
    batch_numbers = range(1, len(split_into_batches(products)) + 1)
    return brute.combine_verdicts(
        [
            read_reply(latest.get(batch_no, {}).get("response"))
            for batch_no in batch_numbers
        ]
    )


def test_judge_vendors_in_batches(spark, data):
    expected = [
        {"vendor": vendor}
        | logged_batch_verdict(data, vendor, distinct_products(lines))
        for vendor, lines in group_rows(data.purchase_orders, "vendor_name").items()
        if vendor is not None
    ]
    assert_rows_equal(judging.judge_vendors_in_batches(spark, data.folder), expected)


def test_detect_anomalies_in_batches(spark, data):
    product_lists = flagged_product_lists(
        brute.score(map(data.embedded, data.purchase_orders))
    )
    expected = [
        row | logged_batch_verdict(data, row["vendor"], row["products"])
        for row in product_lists
    ]
    assert_rows_equal(
        end_to_end.detect_anomalies_in_batches(spark, data.folder), expected
    )


@pytest.mark.also_on("sf0.01")
def test_refresh_vendor_verdicts(spark, data):
    merged = run_statement("merge_order_changes", data.folder).to_pylist()
    before, after = (
        {row["vendor"]: row["products"] for row in flagged_product_lists(lines)}
        for lines in (data.scored, brute.score(merged))
    )
    calls = [
        call
        for call in data.judge_replies
        if call["model_version"] == "1" and call["error"] is None
    ]
    calls = group_rows(
        sorted(calls, key=lambda call: (call["called_at"], call["call_id"])), "vendor"
    )
    expected = []
    for vendor in before | after:
        matched_action = (
            "kept" if before.get(vendor) == after.get(vendor) else "rejudged"
        )
        action = (
            "added"
            if vendor not in before
            else "withdrawn" if vendor not in after else matched_action
        )
        call = (
            {}
            if action == "withdrawn"
            else calls.get(vendor, [{}])[0 if action == "kept" else -1]
        )
        row = {
            "vendor": vendor,
            "action": action,
            "products": after.get(vendor),
            "call_id": call.get("call_id"),
        }
        expected.append(row | read_reply(call.get("response")))
    assert_rows_equal(corrections.refresh_vendor_verdicts(spark, data.folder), expected)


def test_evaluate_learned_judge(spark, data):
    held_out = (
        case for case in data.labelled_vendors if case["labelled_at"] >= OCTOBER
    )
    cases = [case for case in held_out if case["ground_truth"] in (0, 1)]
    learned = dict(
        learning.learn_vendor_judge(spark, data.folder)
        .select("case_id", "model_prediction")
        .collect()
    )
    predictions = {("learned", "local"): [learned[case["case_id"]] for case in cases]}
    for version in (model["model_version"] for model in data.judge_models):
        calls = (
            call
            for call in data.judge_replies
            if call["model_version"] == version and call["error"] is None
        )
        latest = brute.latest_by_key(calls, "vendor", "called_at", "call_id") | {
            None: {}
        }
        responses = (latest.get(case["vendor"], {}).get("response") for case in cases)
        predictions["hosted", version] = [
            read_reply(response)["is_outlier"] for response in responses
        ]

    def f1(counts):
        return ratio(2 * counts["tp"], 2 * counts["tp"] + counts["fp"] + counts["fn"])

    is_shared, expected = [
        None not in by_judge for by_judge in zip(*predictions.values())
    ], []
    for (kind, version), predicted in sorted(predictions.items()):
        pairs = [
            (case["ground_truth"], prediction)
            for case, prediction in zip(cases, predicted)
        ]
        counts = brute.confusion_counts(pairs)
        metrics = {
            "case_count": len(cases),
            "unscored": predicted.count(None),
            "accuracy": ratio(counts["tp"] + counts["tn"], sum(counts.values())),
            "precision_score": ratio(counts["tp"], counts["tp"] + counts["fp"]),
            "recall_score": ratio(counts["tp"], counts["tp"] + counts["fn"]),
            "f1_score": f1(counts),
            "shared_cases": sum(is_shared),
            "shared_f1": f1(brute.confusion_counts(compress(pairs, is_shared))),
        }
        expected.append({"kind": kind, "model_version": version} | counts | metrics)
    best = max(
        (row for row in expected if row["shared_f1"] is not None),
        key=itemgetter("shared_f1"),
        default=None,
    )
    expected = [row | {"is_best": row is best} for row in expected]
    assert_rows_equal(evaluation.evaluate_learned_judge(spark, data.folder), expected)


@pytest.mark.also_on("empty", "sf0.01")
def test_detect_anomalies_end_to_end(spark, data):
    product_lists = flagged_product_lists(
        brute.score(map(data.embedded, data.purchase_orders))
    )
    expected = [
        row | read_reply(data.responses.get(row["vendor"])) for row in product_lists
    ]
    assert_rows_equal(
        end_to_end.detect_anomalies_end_to_end(spark, data.folder), expected
    )


def test_detect_anomalies_offline(spark, data, tmp_path):
    """Read flags from the job output: hashed vectors produce tied PCA components, and any tie-break is valid."""
    verdicts = end_to_end.detect_anomalies_offline(
        spark, data.folder, output=str(tmp_path)
    )
    scored = collect_rows(spark.read.parquet(f"{tmp_path}/scored"))
    assert len(scored) == sum(
        row["vendor_name"] is not None for row in data.purchase_orders
    )
    for lines in group_rows(
        (line for line in scored if line["status"] == "scored"), "vendor_name"
    ).values():
        optimal_error = brute.PcaFit(brute.matrix(lines)).errors.sum()
        assert sum(line["reconstruction_error"] for line in lines) == approx(
            optimal_error, abs=1e-6
        )
    exclusive = exclusive_products(data.purchase_orders)
    expected = []
    for row in flagged_product_lists(scored):
        outliers = (
            set(batch).intersection(exclusive[row["vendor"]])
            for batch in split_into_batches(row["products"])
        )
        batch_verdicts = [
            {"is_outlier": int(bool(items)), "outlier_item": items}
            for items in outliers
        ]
        expected.append(row | brute.combine_verdicts(batch_verdicts))
    assert_rows_equal(verdicts.drop("reason"), expected)


def test_recover_fenced_replies(spark, data):
    expected = []
    for call in brute.latest_by_key(data.judge_replies, "call_id", "call_id").values():
        text = (call["response"] or "").strip(" \t\r\n")
        if call["error"] is None and len(text) >= 6 and text[:3] == text[-3:] == "```":
            inner = text[7 if text[3:7].lower() == "json" else 3 : -3].strip(" \t\r\n")
            recovered = brute.parse_reply_object(inner) is not None
            expected.append(
                call | read_reply(inner) | {"inner_text": inner, "recovered": recovered}
            )
    assert_rows_equal(replies.recover_fenced_replies(spark, data.folder), expected)


def test_evaluate_hybrid(spark, data):
    labelled = (
        case for case in data.labelled_vendors if case["ground_truth"] in (0, 1)
    )
    cases = [case for case in labelled if case["vendor"] in data.vendors]
    flagged = set(data.flagged_vendors)
    judge_flagged = {
        vendor
        for vendor, response in data.responses.items()
        if read_reply(response)["is_outlier"]
    }
    expected = []
    for method, positives in {
        "detector": flagged,
        "judge": judge_flagged,
        "hybrid": flagged & judge_flagged,
    }.items():
        counts = brute.confusion_counts(
            (case["ground_truth"], case["vendor"] in positives) for case in cases
        )
        precision, recall = (
            ratio(counts["tp"], counts["tp"] + counts[error_type])
            for error_type in ("fp", "fn")
        )
        expected.append(
            counts
            | {"method": method, "precision_score": precision, "recall_score": recall}
        )
    assert_rows_equal(evaluation.evaluate_hybrid(spark, data.folder), expected)


def test_judge_metric_intervals(spark, data):
    def compute_metrics(pairs):
        labels, predicted = pairs.T
        true_positives = (labels & predicted).sum()
        return {
            "accuracy": ratio((labels == predicted).sum(), len(pairs)),
            "precision": ratio(true_positives, predicted.sum()),
            "recall": ratio(true_positives, labels.sum()),
            "f1": ratio(2 * true_positives, pairs.sum()),
        }

    pairs = [
        (
            case["ground_truth"],
            read_reply(data.responses.get(case["vendor"]))["is_outlier"],
        )
        for case in data.labelled_vendors
    ]
    pairs = np.array(
        [pair for pair in pairs if set(pair) <= {0, 1}], dtype=int
    ).reshape(-1, 2)
    rng = np.random.default_rng(1)
    resamples = [compute_metrics(rng.choice(pairs, len(pairs))) for _ in range(10_000)]
    rows = collect_rows(evaluation.judge_metric_intervals(spark, data.folder))
    assert {row["metric"]: row["estimate"] for row in rows} == approx(
        compute_metrics(pairs)
    )
    for row in rows:
        assert row["example_count"] == len(pairs)
        if row["estimate"] is None:
            assert row["lower_bound"] is row["upper_bound"] is None
        else:
            values = [
                resample[row["metric"]]
                for resample in resamples
                if resample[row["metric"]] is not None
            ]
            limits = np.quantile(values, [0.005, 0.05, 0.95, 0.995])
            assert (
                limits[0] <= row["lower_bound"] <= limits[1]
                and limits[2] <= row["upper_bound"] <= limits[3]
            )

"""Test the scoring, model and threshold jobs against NumPy reference implementations."""

import math

import numpy as np
import pytest
from pytest import approx

from oddspend.plans import corrections, scoring, thresholds, vendor_models
from tests import awkward
from tests import brute_force as brute
from tests.brute_force import TOLERANCE, PcaFit, group_rows, matrix
from tests.compare import assert_rows_equal, collect_rows

ERROR = "reconstruction_error"


def with_absolute_coordinates(rows):
    return [
        row | {axis: row[axis] and abs(row[axis]) for axis in ("pca1", "pca2")}
        for row in rows
    ]


def multi_line_fits(data):
    return {vendor: fit for vendor, fit in data.fits.items() if len(fit.errors) > 1}


@pytest.mark.also_on("empty", "sf0.01")
def test_score_orders(spark, data):
    assert_rows_equal(
        with_absolute_coordinates(
            collect_rows(scoring.score_orders(spark, data.folder))
        ),
        with_absolute_coordinates(data.scored),
    )


def test_score_orders_with_custom_group_and_percentile(spark, data):
    scored_df = scoring.score_orders(spark, data.folder, group="amount", percentile=80)
    assert_rows_equal(
        scored_df.drop("pca1", "pca2"), brute.score(data.embedded_orders, "amount", 80)
    )


def test_pca_coordinates(spark, data):
    expected = []
    for lines in data.usable_by_vendor.values():
        lines = sorted(map(dict, lines), key=lambda line: line["line_id"])
        for axis in ("pca1", "pca2") if len(lines) > 1 else ():
            first_nonzero = next(
                (line[axis] for line in lines if abs(line[axis]) >= 1e-6), 1
            )
            for line in lines:
                line[axis] = (
                    0.0
                    if abs(line[axis]) < 1e-6
                    else line[axis] * math.copysign(1, first_nonzero)
                )
        expected += lines
    assert_rows_equal(scoring.pca_coordinates(spark, data.folder), expected)


def test_score_by_cost_centre(spark, data):
    scored = brute.score(data.embedded_orders, "cost_centre", 99.9)
    expected = [line for line in scored if line["status"] != "bad_vector"]
    assert_rows_equal(scoring.score_by_cost_centre(spark, data.folder), expected)


def test_score_small_vendors_pooled(spark, data):
    small_groups = [
        lines
        for vendor, lines in data.usable_by_vendor.items()
        if data.distinct_vectors[vendor] <= 3
    ]
    expected = brute.score(
        [line | {"pool": 0} for lines in small_groups for line in lines], "pool"
    )
    assert_rows_equal(scoring.score_small_vendors_pooled(spark, data.folder), expected)


def test_score_new_orders(spark, data):
    assert_rows_equal(
        scoring.score_new_orders(spark, data.folder), data.new_order_scores
    )


def test_approx_pca_scores(spark, data):
    actual = group_rows(
        collect_rows(scoring.approx_pca_scores(spark, data.folder)), "vendor_name"
    )
    assert actual.keys() == multi_line_fits(data).keys()
    for vendor, fit in multi_line_fits(data).items():
        rows_by_id = {row["line_id"]: row for row in actual[vendor]}
        rows = [rows_by_id[line["line_id"]] for line in data.usable_by_vendor[vendor]]
        errors, pca1, pca2 = (
            np.array([row[column] for row in rows])
            for column in (ERROR, "pca1", "pca2")
        )
        assert len(actual[vendor]) == len(rows)
        assert errors.mean() <= 1.02 * fit.errors.mean() + 1e-6
        assert errors == approx(
            ((fit.z**2).sum(axis=1) - pca1**2 - pca2**2) / 64, abs=1e-8
        )
        assert [row["is_anomaly"] for row in rows] == list(
            errors - np.percentile(errors, 99) > TOLERANCE
        )


def test_approx_pca_flags_are_deterministic(spark, data):
    first_df, second_df = (
        scoring.approx_pca_scores(spark, data.folder).select("line_id", "is_anomaly")
        for _ in range(2)
    )
    assert_rows_equal(first_df, collect_rows(second_df))


@pytest.mark.also_on("sf0.01")
def test_backtest_monthly_refits(spark, data):
    backtest_lines = []
    for lines in data.usable_by_vendor.values():
        dated_lines = [
            line | {"month": f"{line['ordered_at']:%Y-%m}"}
            for line in lines
            if line["ordered_at"]
        ]
        for month, month_lines in group_rows(dated_lines, "month").items():
            history, flags = matrix(
                line for line in dated_lines if line["month"] < month
            ), [None] * len(month_lines)
            if len(set(map(tuple, history))) >= 4:
                fit = PcaFit(history)
                flags = (
                    fit.errors_of(matrix(month_lines)) - fit.threshold > TOLERANCE
                ).tolist()
            backtest_lines += [
                line | {"flag": flag} for line, flag in zip(month_lines, flags)
            ]
    expected = [
        {
            "order_month": month,
            "line_count": len(lines),
            "scored_lines": sum(line["flag"] is not None for line in lines),
            "flagged_lines": sum(bool(line["flag"]) for line in lines),
            "flagged_vendors": len(
                {line["vendor_name"] for line in lines if line["flag"]}
            ),
        }
        | brute.confusion_counts(
            (data.audits.get(line["line_id"], {}).get("ground_truth"), line["flag"])
            for line in lines
        )
        for month, lines in group_rows(backtest_lines, "month").items()
    ]
    assert_rows_equal(thresholds.backtest_monthly_refits(spark, data.folder), expected)


def test_trimmed_refit_scores(spark, data):
    expected = {}
    remaining = [line for line in data.scored if line["status"] == "scored"]
    for round_number in (1, 2, 3):
        scored = brute.score(remaining)
        expected |= {
            line["line_id"]: line
            | {"flagged_round": round_number * line["is_anomaly"] or None}
            for line in scored
        }
        remaining = [line for line in scored if not line["is_anomaly"]]
    assert_rows_equal(
        scoring.trimmed_refit_scores(spark, data.folder), list(expected.values())
    )


def test_rescore_changed_vendors(spark, data):
    lines_by_id = {line["line_id"]: line for line in data.embedded_orders}
    changed_vendors = set()
    for line_id, change in brute.latest_by_key(
        data.order_changes, "line_id", "changed_at", "change_id"
    ).items():
        old_line = lines_by_id.pop(line_id, None)
        changed_vendors.add(old_line and old_line["vendor_name"])
        if change["op"] != "delete":
            same_text = old_line and all(
                old_line[column] == change[column]
                for column in ("vendor_name", "psg_description")
            )
            lines_by_id[line_id] = (
                old_line | change if same_text else data.embedded(change)
            )
            changed_vendors.add(change["vendor_name"])
    expected = [
        line | {"rescored": line["vendor_name"] in changed_vendors}
        for line in brute.score(lines_by_id.values())
    ]
    assert_rows_equal(corrections.rescore_changed_vendors(spark, data.folder), expected)


def test_standardize_vectors(spark, data):
    expected = [
        line | {"z_scores": z.tolist(), "squared_length": float(z @ z)}
        for vendor, lines in data.usable_by_vendor.items()
        for line, z in zip(lines, data.fits[vendor].z)
    ]
    assert_rows_equal(vendor_models.standardize_vectors(spark, data.folder), expected)


def test_vendor_correlations(spark, data):
    expected = [
        {
            "vendor_name": vendor,
            "dim": dim,
            "line_count": len(fit.z),
            "correlations": row,
        }
        for vendor, fit in multi_line_fits(data).items()
        for dim, row in enumerate(fit.covariance.tolist())
    ]
    assert_rows_equal(vendor_models.vendor_correlations(spark, data.folder), expected)


def test_fit_vendor_models(spark, data):
    models = collect_rows(vendor_models.fit_vendor_models(spark, data.folder))
    assert sorted(model["vendor_name"] for model in models) == sorted(
        multi_line_fits(data)
    )
    for model in models:
        fit = data.fits[model["vendor_name"]]
        variances = [model["variance1"], model["variance2"]]
        components = np.array(
            [axis for axis in (model["component1"], model["component2"]) if axis]
        ).reshape(-1, 64)
        assert (model["line_count"], model["varying_dims"]) == (
            len(fit.z),
            fit.varies.sum(),
        )
        assert variances == approx(fit.variances[:2].tolist(), abs=TOLERANCE)
        assert model["explained_share"] == approx(
            brute.ratio(sum(variances), fit.varies.sum())
        )
        assert components @ components.T == approx(
            np.eye(np.count_nonzero(variances)), abs=1e-7
        )
        assert components @ fit.covariance == approx(
            components * np.c_[variances[: len(components)]], abs=1e-7
        )


def test_choose_component_count(spark, data):
    expected = []
    for vendor, fit in data.fits.items():
        if data.distinct_vectors[vendor] > 1:
            cumulative_ratios = (fit.variances.cumsum() / fit.variances.sum()).tolist()
            count = next(
                count
                for count, ratio in enumerate(cumulative_ratios, 1)
                if ratio >= 0.9 - TOLERANCE
            )
            result = {
                "components": count,
                "kept_share": cumulative_ratios[count - 1],
                "default_share": cumulative_ratios[1],
            }
            expected.append({"vendor_name": vendor, "line_count": len(fit.z)} | result)
    assert_rows_equal(
        vendor_models.choose_component_count(spark, data.folder), expected
    )


def test_global_principal_components(spark, data):
    rows = collect_rows(
        vendor_models.global_principal_components(spark, data.folder).orderBy(
            "component_no"
        )
    )
    vectors = matrix(
        line for line in data.embedded_orders if brute.usable(line["embedding_output"])
    )
    assert [row["component_no"] for row in rows] == (
        list(range(1, 9)) if len(vectors) else []
    )
    if rows:
        fit = PcaFit(vectors)
        components = np.array([row["loadings"] for row in rows])
        assert [row["explained_variance"] for row in rows] == approx(fit.variances[:8])
        assert [row["explained_share"] for row in rows] == approx(
            fit.variances[:8] / fit.varies.sum()
        )
        assert components @ components.T == approx(np.eye(8), abs=1e-7)
        assert components @ fit.covariance == approx(
            components * fit.variances[:8, None], abs=1e-7
        )


def test_zero_variance_global_components_have_unit_norm(spark, tmp_path):
    lines = [
        {"line_id": i, "order_id": i, "embedding_output": [float(i)] * 64}
        for i in range(2)
    ]
    data_dir = awkward.write_tables(tmp_path, {"embedded_orders": lines})
    rows = collect_rows(
        vendor_models.global_principal_components(spark, data_dir).orderBy(
            "component_no"
        )
    )
    assert [row["explained_share"] for row in rows] == approx([1] + [0] * 7)
    assert [np.linalg.norm(row["loadings"]) for row in rows] == approx([1] * 8)


def test_vendor_thresholds(spark, data):
    expected = [
        {
            "vendor_name": vendor,
            "scored_lines": len(fit.errors),
            "threshold": fit.threshold,
            "mean_error": fit.errors.mean(),
            "max_error": fit.errors.max(),
            "flagged_lines": int((fit.errors - fit.threshold > TOLERANCE).sum()),
        }
        for vendor, fit in multi_line_fits(data).items()
    ]
    assert_rows_equal(thresholds.vendor_thresholds(spark, data.folder), expected)


def test_approx_vendor_thresholds(spark, data):
    rows = collect_rows(thresholds.approx_vendor_thresholds(spark, data.folder))
    assert sorted(row["vendor_name"] for row in rows) == sorted(multi_line_fits(data))
    for row in rows:
        errors = np.sort(data.fits[row["vendor_name"]].errors)
        min_rank = max(1, math.floor(0.989 * len(errors)))
        max_rank = math.ceil(0.991 * len(errors))
        assert (
            errors[min_rank - 1] - TOLERANCE
            <= row["threshold"]
            <= errors[max_rank - 1] + TOLERANCE
        )
        assert row["scored_lines"] == len(errors)
        assert row["flagged_lines"] == (errors - row["threshold"] > TOLERANCE).sum()


def test_threshold_sweep(spark, data):
    expected = []
    for per_mille in (900, 950, 990, 995, 999):
        scored = brute.score(data.embedded_orders, percentile=per_mille / 10)
        flagged = [line["vendor_name"] for line in scored if line["is_anomaly"]]
        product_count = sum(
            len(brute.distinct_products(data.vendors[vendor]))
            for vendor in set(flagged)
        )
        counts = {
            "flagged_lines": len(flagged),
            "flagged_vendors": len(set(flagged)),
            "products_to_judge": product_count,
        }
        expected.append({"per_mille": per_mille} | counts)
    assert_rows_equal(thresholds.threshold_sweep(spark, data.folder), expected)


def test_tune_threshold(spark, data):
    expected = []
    for per_mille in (800, 900, 950, 990, 995, 999):
        confusion = brute.confusion_counts(
            (data.audits[line["line_id"]]["ground_truth"], line["is_anomaly"])
            for line in brute.score(data.embedded_orders, percentile=per_mille / 10)
            if line["status"] == "scored" and line["line_id"] in data.audits
        )
        f1 = (
            brute.ratio(
                2 * confusion["tp"],
                2 * confusion["tp"] + confusion["fp"] + confusion["fn"],
            )
            or 0.0
        )
        expected.append(
            confusion | {"per_mille": per_mille, "f1_score": f1, "is_best": False}
        )
    max(expected, key=lambda row: (row["f1_score"], row["per_mille"]))["is_best"] = True
    assert_rows_equal(thresholds.tune_threshold(spark, data.folder), expected)


def test_detector_auc_by_vendor_size(spark, data):
    errors_by_band = {}
    for line in data.scored:
        if line["status"] == "scored" and line["line_id"] in data.audits:
            size = len(data.usable_by_vendor[line["vendor_name"]])
            errors_by_label = errors_by_band.setdefault(
                "small" if size < 20 else "medium" if size < 200 else "large", ([], [])
            )
            errors_by_label[data.audits[line["line_id"]]["ground_truth"]].append(
                round(line[ERROR], 6)
            )
    expected = [
        {
            "size_band": band,
            "positives": len(positives),
            "negatives": len(negatives),
            "roc_auc": brute.auc(positives, negatives),
        }
        for band, (negatives, positives) in errors_by_band.items()
    ]
    assert_rows_equal(
        thresholds.detector_auc_by_vendor_size(spark, data.folder), expected
    )

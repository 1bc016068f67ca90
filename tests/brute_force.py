"""Brute-force reference implementation of the library's logic, without Spark. Favours simplicity over speed."""

import json
from collections import defaultdict
from collections.abc import Iterable
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq

TOLERANCE = 1e-9


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return dict(groups)


def latest_by_key(rows: Iterable[dict], key: str, *order_by: str) -> dict:
    return {row[key]: row for row in sorted(rows, key=itemgetter(*order_by))}


def usable(vector: list | None) -> bool:
    return (
        vector is not None
        and len(vector) == 64
        and None not in vector
        and bool(np.isfinite(vector).all())
    )


def matrix(lines: Iterable[dict]) -> np.ndarray:
    return np.array([line["embedding_output"] for line in lines]).reshape(-1, 64)


def text_of(line: dict) -> str | None:
    parts = line["vendor_name"], line["psg_description"]
    return None if None in parts else "_".join(parts)


def distinct_products(lines: Iterable[dict]) -> list[str]:
    return sorted({line["psg_description"] for line in lines} - {None})


class PcaFit:
    """A standard scaler and PCA model, with the components computed by singular value decomposition."""

    def __init__(self, vectors: np.ndarray):
        self.varies = np.ptp(vectors, axis=0) > 0
        self.means = np.where(self.varies, vectors.mean(axis=0), vectors[0])
        self.divisors = np.where(self.varies, vectors.std(axis=0), 1)
        self.z = (vectors - self.means) / self.divisors
        self.covariance = self.z.T @ self.z / len(vectors)
        _, singular_values, self.axes = np.linalg.svd(self.z, full_matrices=False)
        self.variances = singular_values**2 / len(vectors)
        self.errors = self.errors_of(vectors)
        self.threshold = np.percentile(self.errors, 99)

    def errors_of(self, vectors: np.ndarray) -> np.ndarray:
        z = (vectors - self.means) / self.divisors
        errors = ((z - z @ self.axes[:2].T @ self.axes[:2]) ** 2).mean(axis=1)
        return np.where(errors < TOLERANCE, 0, errors)


def score(
    lines: Iterable[dict], group_col: str = "vendor_name", percentile: float = 99
) -> list[dict]:
    defaults = {
        "status": "bad_vector",
        "is_anomaly": False,
        "reconstruction_error": None,
        "pca1": None,
        "pca2": None,
    }
    scored = [line | defaults for line in lines if line[group_col] is not None]
    for group in group_rows(
        (line for line in scored if usable(line["embedding_output"])), group_col
    ).values():
        if len(group) == 1:
            group[0]["status"] = "too_few"
            continue
        fit = PcaFit(matrix(group))
        threshold = np.percentile(fit.errors, percentile)
        for line, error, (pca1, pca2) in zip(
            group, fit.errors.tolist(), (fit.z @ fit.axes[:2].T).tolist()
        ):
            line.update(
                status="scored", reconstruction_error=error, pca1=pca1, pca2=pca2
            )
            line.update(
                threshold=float(threshold),
                is_anomaly=bool(error - threshold > TOLERANCE),
            )
    return scored


def parse_reply_object(response: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(response, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def read_reply(response: str | None) -> dict:
    def to_string(value) -> str | None:
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    reply = parse_reply_object(response)
    if reply is None:
        return {"is_outlier": None, "reason": None, "outlier_item": None}
    flag = reply.get("is_outlier", 0)
    items = reply.get("outliers")
    if isinstance(flag, str):
        flag = {"1": 1, "1.0": 1, "true": 1, "0": 0, "0.0": 0, "false": 0}.get(
            flag.lower()
        )
    return {
        "is_outlier": int(flag) if flag in (0, 1) else None,
        "reason": to_string(reply.get("reason")),
        "outlier_item": (
            [to_string(item) for item in items] if isinstance(items, list) else None
        ),
    }


def combine_verdicts(batches: list[dict]) -> dict:
    """Aggregate a vendor's batch verdicts, given in batch order, into one verdict."""
    outlier_batches = [batch for batch in batches if batch["is_outlier"]]
    failed_count = sum(batch["is_outlier"] is None for batch in batches)
    is_outlier = 1 if outlier_batches else 0 if batches and not failed_count else None
    items = sorted(
        {item for batch in outlier_batches for item in batch["outlier_item"] or []}
        - {None}
    )
    return {
        "batch_count": len(batches),
        "failed_batches": failed_count,
        "is_outlier": is_outlier,
        "outlier_item": None if is_outlier is None else items,
        "reason": outlier_batches[0].get("reason") if outlier_batches else None,
    }


def confusion_counts(pairs: Iterable[tuple]) -> dict:
    """Return confusion matrix counts for (label, prediction) pairs."""
    pairs = list(pairs)
    cells = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
    return {name: pairs.count(cell) for name, cell in cells.items()}


def ratio(numerator: float, denominator: float) -> float | None:
    return numerator / denominator if denominator else None


def auc(positives: list[float], negatives: list[float]) -> float | None:
    signs = np.sign(np.subtract.outer(positives, negatives))
    return float(signs.mean() + 1) / 2 if signs.size else None


class InMemoryDataset:
    """An in-memory view of a data directory. Each table is a lazily loaded attribute holding a list of rows."""

    def __init__(self, folder: str):
        self.folder = folder

    def __getattr__(self, table: str) -> list[dict]:
        if table.startswith("_"):
            raise AttributeError(table)
        return self.__dict__.setdefault(
            table, pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        )

    @cached_property
    def scored(self) -> list[dict]:
        return score(self.embedded_orders)

    @cached_property
    def vendors(self) -> dict[str, list[dict]]:
        return group_rows(self.scored, "vendor_name")

    @cached_property
    def flagged_vendors(self) -> dict[str, list[dict]]:
        return {
            name: lines
            for name, lines in self.vendors.items()
            if any(line["is_anomaly"] for line in lines)
        }

    @cached_property
    def usable_by_vendor(self) -> dict[str, list[dict]]:
        return group_rows(
            (line for line in self.scored if line["status"] != "bad_vector"),
            "vendor_name",
        )

    @cached_property
    def fits(self) -> dict[str, PcaFit]:
        return {
            vendor: PcaFit(matrix(lines))
            for vendor, lines in self.usable_by_vendor.items()
        }

    @cached_property
    def distinct_vectors(self) -> dict[str, int]:
        return {
            vendor: len(set(map(tuple, matrix(lines))))
            for vendor, lines in self.usable_by_vendor.items()
        }

    @cached_property
    def logged_vectors(self) -> dict[str, list[float]]:
        valid_calls = (
            call for call in self.embedding_replies if usable(call["embedding"])
        )
        latest = latest_by_key(valid_calls, "input_text", "called_at", "call_id")
        return {text: call["embedding"] for text, call in latest.items()}

    def embedded(self, line: dict) -> dict:
        return line | {"embedding_output": self.logged_vectors.get(text_of(line))}

    @cached_property
    def responses(self) -> dict[str, str | None]:
        calls = (
            call
            for call in self.judge_replies
            if call["model_version"] == "1" and call["error"] is None
        )
        latest = latest_by_key(calls, "vendor", "called_at", "call_id")
        return {
            vendor: call["response"]
            for vendor, call in latest.items()
            if vendor is not None
        }

    @cached_property
    def audits(self) -> dict[int, dict]:
        labelled_audits = (
            audit for audit in self.line_audits if audit["ground_truth"] in (0, 1)
        )
        return latest_by_key(labelled_audits, "line_id", "audited_at", "audit_id")

    @cached_property
    def new_order_scores(self) -> list[dict]:
        rows = []
        for line in map(
            self.embedded,
            latest_by_key(self.purchase_orders, "line_id", "line_id").values(),
        ):
            result = {
                "status": "no_vector",
                "reconstruction_error": None,
                "threshold": None,
                "is_anomaly": False,
            }
            if (
                line["embedding_output"]
                and self.distinct_vectors.get(line["vendor_name"], 0) < 4
            ):
                result["status"] = "no_model"
            elif line["embedding_output"]:
                fit = self.fits[line["vendor_name"]]
                error = float(fit.errors_of(matrix([line]))[0])
                threshold = float(fit.threshold)
                result.update(
                    status="scored", reconstruction_error=error, threshold=threshold
                )
                result["is_anomaly"] = error - threshold > TOLERANCE
            rows.append(line | result)
        return rows

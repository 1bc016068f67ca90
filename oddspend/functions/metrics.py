"""Binary classification metrics, with 1 as the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_MATRIX_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}


def is_labelled(label_col: str = "ground_truth") -> Column:
    """Return whether the label is 0 or 1. Never null."""
    return F.coalesce(F.col(label_col).isin(0, 1), F.lit(False))


def outcome(label_col: str, prediction_col: str) -> Column:
    """Return the row's confusion matrix cell, or 'unlabelled' or 'unscored' if it lacks a valid label or prediction."""
    result = F.when(~is_labelled(label_col), "unlabelled")
    for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items():
        result = result.when(
            (F.col(label_col) == actual) & (F.col(prediction_col) == predicted), cell
        )
    return result.otherwise("unscored")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def confusion_counts(
    label: Column, prediction: Column, weight: Column | int = 1
) -> list[Column]:
    """Return the tp, fp, tn and fn aggregates, weighting each row by `weight`. Null predictions are ignored."""
    return [
        total(
            F.when((label == actual) & (prediction.cast("int") == predicted), weight)
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
    ]


def metric_fractions(tp, fp, tn, fn) -> dict[str, tuple]:
    """Return each metric's (numerator, denominator). The counts can be columns, arrays or scalars."""
    return {
        "accuracy": (tp + tn, tp + fp + tn + fn),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }


def metric(name: str) -> Column:
    """Compute the named metric from the tp, fp, tn and fn columns. Null if its denominator is 0."""
    return F.try_divide(*metric_fractions(*map(F.col, CONFUSION_MATRIX_CELLS))[name])

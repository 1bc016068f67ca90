"""Validation and arithmetic for embedding vectors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 64

# Magnitudes and differences below this value are treated as floating-point error.
TOLERANCE = 1e-9


def is_valid_vector(
    vector: Column | str, dimensions: Column | int = DIMENSIONS
) -> Column:
    """Return whether the vector has exactly `dimensions` values, all finite. Never null.

    This runs on every row, so it avoids `forall`, which Spark interprets instead of compiling.
    Null elements are caught by `array_contains`, which returns null if the array has a null and no match.
    """
    is_valid = (
        (F.array_size(vector) == dimensions)
        & ~F.array_contains(vector, math.nan)
        & (F.array_max(vector) < math.inf)
        & (F.array_min(vector) > -math.inf)
    )
    return F.coalesce(is_valid, F.lit(False))


def vector_validation_error(
    vector: Column | str, dimensions: int = DIMENSIONS
) -> Column:
    """Return the vector's first validation error, or null if it is valid."""
    return (
        F.when(is_valid_vector(vector, dimensions), None)
        .when(F.isnull(vector), "no_vector")
        .when(F.array_size(vector) != dimensions, "wrong_length")
        .when(F.exists(vector, F.isnull), "null_value")
        .otherwise("not_finite")
    )


def fingerprint(vector: Column | str) -> Column:
    """Return a 128-bit hash of a valid vector, so vectors can be compared without shuffling the full arrays."""
    return F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )


def aggregate_elementwise(
    agg_func: str, vector_col: str, dimensions: int = DIMENSIONS
) -> Column:
    """Apply the named SQL aggregate function element-wise to a group of valid vectors."""
    return F.expr(
        "array({})".format(
            ", ".join(f"{agg_func}(`{vector_col}`[{i}])" for i in range(dimensions))
        )
    )


def sum_vector(vector_col: str, dimensions: int = DIMENSIONS) -> Column:
    """Aggregate a group of valid vectors into their element-wise sum."""
    return aggregate_elementwise("sum", vector_col, dimensions)


def mean_vector(vector_col: str, dimensions: int = DIMENSIONS) -> Column:
    """Aggregate a group of valid vectors into their element-wise mean."""
    return F.transform(
        sum_vector(vector_col, dimensions), lambda total: total / F.count(vector_col)
    )


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return F.sqrt(_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b))))


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    return _sum(F.zip_with(left, right, lambda a, b: a * b))


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two vectors. Null if either is null or all zeros."""
    return F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def snap_to_zero(value: Column, tolerance: float = TOLERANCE) -> Column:
    """Return 0 if the value's magnitude is below `tolerance`, otherwise the value."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def exceeds_threshold(error: Column, threshold: Column) -> Column:
    """Return whether the error exceeds the threshold by more than `TOLERANCE`. False if either is null."""
    return F.coalesce(error - threshold > TOLERANCE, F.lit(False))

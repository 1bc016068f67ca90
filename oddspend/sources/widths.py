"""Infer and validate the dimensions of a vector column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.vectors import is_valid_vector
from oddspend.sources.schemas import SchemaError

# Below this count, vectors of a different width may just be malformed rather than a sign of misconfiguration.
_MIN_VECTORS_FOR_MISMATCH = 10


def find_most_common_width(df: DataFrame, vector_col: str) -> tuple[int | None, int]:
    """Return the most common length among non-empty, finite vectors and its count. Ties go to the greatest length."""
    width = F.array_size(vector_col)
    # Avoid a filter here: predicate pushdown into a view would compute its vectors twice.
    valid_widths = df.select(
        F.when((width > 0) & is_valid_vector(vector_col, width), width).alias("width")
    )
    counts = valid_widths.groupBy("width").agg(F.count("width").alias("count"))
    return tuple(counts.orderBy(F.desc("count"), F.desc("width")).first() or (None, 0))


def require_width(df: DataFrame, vector_col: str, dimensions: int) -> DataFrame:
    """Return `df`, or raise SchemaError if `dimensions` is clearly misconfigured and would invalidate every vector.

    The check short-circuits at the first vector of the expected length.
    """
    if df.where(F.array_size(vector_col) == dimensions).isEmpty():
        width, count = find_most_common_width(df, vector_col)
        if count >= _MIN_VECTORS_FOR_MISMATCH:
            raise SchemaError(
                f"No {vector_col} has {dimensions} values, but {count} have {width}; set dimensions={width}"
            )
    return df

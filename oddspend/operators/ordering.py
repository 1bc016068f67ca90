"""Order-dependent operations that avoid sorting all rows for a key in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddspend.session import MAX_GROUP_ROWS, get_size_limit
from oddspend.sources.scratch import checkpoint

CHUNK_COLUMN = "_chunk"

SortOrder = Sequence[Column | str]


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the last row per key by `order_by`. Uses an aggregate, so each task shuffles one row per key."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def get_earliest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row per key by `order_by`."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def sort_into_chunks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the rows globally and add a chunk ID that increases with the sort order.

    Each chunk fits in one task. `order_by` must define a total order on distinct rows. The result is
    checkpointed because range boundaries are sampled and could change on recomputation.
    """
    max_rows = get_size_limit(df.sparkSession, MAX_GROUP_ROWS)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.withColumn(
            CHUNK_COLUMN, F.expr(f"monotonically_increasing_id() div {max_rows}")
        )
    )


def add_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight_column: str
) -> DataFrame:
    """Add per-key sums of `weight_column`: `before` over the preceding rows and `overall` over all rows.

    Windows run within chunks and over chunk totals, never over all rows for a key.
    """
    chunks = sort_into_chunks(df, [*keys, *order_by])
    key_window = Window.partitionBy(*keys)
    chunk_window = (
        Window.partitionBy(*keys, CHUNK_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        chunks.groupBy(*keys, CHUNK_COLUMN)
        .agg(F.sum(weight_column).alias("_weight"))
        .withColumn(
            "_offset",
            F.sum("_weight").over(key_window.orderBy(CHUNK_COLUMN)) - F.col("_weight"),
        )
        .withColumn("overall", F.sum("_weight").over(key_window))
    )
    preceding_total = (
        F.col("_offset")
        + F.sum(weight_column).over(chunk_window)
        - F.col(weight_column)
    )
    return (
        chunks.join(offsets, [*keys, CHUNK_COLUMN])
        .withColumn("before", preceding_total)
        .drop(CHUNK_COLUMN, "_weight", "_offset")
    )


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_column: str, levels: Sequence[float]
) -> DataFrame:
    """Compute the `count` and linearly interpolated `quantiles` (levels 0 to 1) of non-null values per key.

    Matches Spark's `percentile` without holding all of a key's distinct values in one task.
    """
    value_counts = (
        df.where(F.isnotnull(value_column)).groupBy(*keys, value_column).count()
    )

    def interpolate_quantile(level: float) -> Column:
        position = level * (F.col("overall") - 1)
        lower = F.max(F.when(F.col("before") <= F.floor(position), F.col(value_column)))
        upper = F.max(F.when(F.col("before") <= F.ceil(position), F.col(value_column)))
        return lower + (upper - lower) * (position - F.floor(position))

    return (
        add_running_total(value_counts, keys, [value_column], "count")
        .groupBy(*keys, "overall")
        .agg(F.array(*map(interpolate_quantile, levels)).alias("quantiles"))
        .withColumnRenamed("overall", "count")
    )


def mark_best(df: DataFrame, metric_column: str, *tiebreakers: Column) -> DataFrame:
    """Add `is_best`, which is true for the row with the highest non-null metric.

    Uses an unpartitioned window, so it is intended for small inputs such as a list of candidate settings.
    """
    rank = F.row_number().over(
        Window.orderBy(F.desc_nulls_last(metric_column), *tiebreakers)
    )
    return df.withColumn("is_best", (rank == 1) & F.isnotnull(metric_column))


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, agg_fn: Callable
) -> DataFrame:
    values = F.struct(*(column for column in df.columns if column not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_fn(values, F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )

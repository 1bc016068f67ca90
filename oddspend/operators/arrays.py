"""Conversions between Arrow columns and NumPy arrays for executor-side code."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A single row can hold an entire matrix, so batches built row by row are limited by byte size.
_BATCH_BYTES = 4 << 20


def extended_schema(
    df: DataFrame, columns: Sequence[str], extra_ddl: str
) -> StructType:
    """Return the schema of the selected `columns`, followed by the fields in `extra_ddl`."""
    return StructType(
        [*df.select(*columns).schema.toNullable(), *StructType.fromDDL(extra_ddl)]
    )


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_matrix(column: pa.Array | pa.ChunkedArray, *shape: int) -> np.ndarray:
    """Convert a column to a (rows, *shape) array. Every entry must be non-null and have the given `shape`."""
    return np.asarray(
        pc.list_flatten(column, recursive=True), dtype=np.float64
    ).reshape(len(column), *shape)


def to_column(values: np.ndarray) -> pa.Array:
    """Convert an array to a column with one entry per row and one list level per extra axis. Inverse of `to_matrix`."""
    if values.ndim == 1:
        return pa.array(values)
    num_rows, width, *inner_shape = values.shape
    offsets = pa.array(np.arange(num_rows + 1) * width, pa.int32())
    return pa.ListArray.from_arrays(
        offsets, to_column(values.reshape(num_rows * width, *inner_shape))
    )


def scatter_with_nulls(
    values: np.ndarray, valid_mask: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a column with `values`, in order, where `valid_mask` is true and null elsewhere."""
    if not valid_mask.any():
        return pa.nulls(len(valid_mask), kind)
    return (
        to_column(values)
        .cast(kind)
        .take(pa.array(valid_mask.cumsum() - 1, mask=~valid_mask))
    )


def to_batches(rows: Iterable[Sequence], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Convert rows of scalars and NumPy arrays to record batches."""

    def build_batch(batch_rows: list[Sequence]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(_to_arrow_array, zip(*batch_rows), schema.types)), schema
        )

    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(
            value.nbytes for value in row if isinstance(value, np.ndarray)
        )
        if buffer_bytes >= _BATCH_BYTES:
            yield build_batch(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield build_batch(buffer)


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    """Build an Arrow array from scalars or variable-length arrays."""
    if not pa.types.is_list(kind):
        return pa.array(values, kind)
    offsets = pa.array(np.cumsum([0, *map(len, values)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, to_column(np.concatenate(values))).cast(
        kind
    )

"""Join a large table with a small set of changes, avoiding a shuffle of the table where possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.metrics import total
from oddspend.operators.shards import Shards
from oddspend.session import can_broadcast

# Size of one key in a broadcast hash table, excluding any string data.
_BYTES_PER_KEY = 32


class KeyFilter:
    """A join pre-filter that broadcasts the key hashes of a materialised DataFrame.

    This is only an optimisation: callers must still join on the actual keys. If there are too many rows to
    broadcast, every row of the other table is a possible match. Pass `row_count`, if known, to skip the count.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], row_count: int | None = None
    ):
        self._hash = F.xxhash64(*keys)
        is_broadcastable = can_broadcast(
            rows.sparkSession,
            (rows.count() if row_count is None else row_count) * _BYTES_PER_KEY,
        )
        self._hashes = (
            F.broadcast(rows.select(self._hash.alias("_wanted")))
            if is_broadcastable
            else None
        )

    def possible_matches(self, df: DataFrame) -> DataFrame:
        """Return all rows that match one of the keys. The result may include false positives."""
        return df if self._hashes is None else self._filter(df, "left_semi")

    def certain_misses(self, df: DataFrame) -> DataFrame:
        """Return the rows excluded by `possible_matches`."""
        return df.limit(0) if self._hashes is None else self._filter(df, "left_anti")

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self._hashes, self._hash == F.col("_wanted"), how)


def split_by_key(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (matched, unmatched) rows by `keys_df`, which must be materialised and deduplicated."""
    (size_bytes,) = keys_df.agg(total(F.octet_length(key) + _BYTES_PER_KEY)).first()
    if can_broadcast(df.sparkSession, size_bytes):
        return df.join(F.broadcast(keys_df), key, "left_semi"), df.join(
            F.broadcast(keys_df), key, "left_anti"
        )
    shards = Shards(df, [key])
    return shards.join(df, keys_df, "left_semi"), shards.join(df, keys_df, "left_anti")

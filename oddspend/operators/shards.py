"""Key salting for skewed data: split oversized keys into shards to limit the rows per task."""

import logging
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.session import MAX_GROUP_ROWS, get_size_limit
from oddspend.sources.scratch import checkpoint

_log = logging.getLogger(__name__)

SHARD_COLUMN = "_shard"

# Maximum number of oversized keys to broadcast, at 12 bytes per key.
MAX_BROADCAST_KEYS = 1_000_000

# Up to this many oversized keys are inlined in an IN filter, which unlike a join runs before other columns are computed.
_MAX_LITERAL_KEYS = 256

# Minimum number of shards per oversized key, so that it is processed in parallel on several cores.
_MIN_SHARDS = 32


class _ShardCounts(NamedTuple):
    """Shard counts per oversized key. The `largest` are broadcast; the `others` are too small to skew their join."""

    rows: int
    keys: int
    largest: pa.Table
    others: DataFrame | None


class Shards:
    """Detects a DataFrame's oversized keys and the number of shards each one needs.

    Counts are computed lazily, in one pre-aggregated pass over the key columns. The methods accept the original
    DataFrame or any derived from it, and add no overhead to the query plan if no key is oversized.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        max_rows: int | None = None,
        name: str = SHARD_COLUMN,
        min_shards: int = _MIN_SHARDS,
    ):
        self.keys, self.name = list(keys), name
        self._rows, self._min_shards = rows, min_shards
        self._max_rows = max_rows or get_size_limit(rows.sparkSession, MAX_GROUP_ROWS)

    @property
    def row_count(self) -> int:
        """Total number of rows, computed in the same pass as the shard counts."""
        return self._shard_counts.rows

    @property
    def oversized_keys(self) -> int:
        """Number of keys that need sharding."""
        return self._shard_counts.keys

    def whole(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key fits in a single task."""
        if not self.oversized_keys:
            return rows
        return self._where(rows, oversized=False) if self._any_whole else rows.limit(0)

    def oversized(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is too large for a single task."""
        return (
            self._where(rows, oversized=True) if self.oversized_keys else rows.limit(0)
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a shard ID to each row, using 0 for keys that fit in a single task.

        Shards are assigned by row position, so duplicate rows are distributed too. Sorting within partitions makes
        this deterministic: a task retried after executor loss assigns every row to the same shard as before.
        """
        if not self.oversized_keys:
            return rows.withColumn(self.name, F.lit(0))
        sorted_df = self._with_counts(rows).sortWithinPartitions(
            _content_hash_if_oversized(rows)
        )
        return sorted_df.withColumn(
            self.name, F.pmod(F.hash(F.monotonically_increasing_id()), "_shards")
        ).drop("_shards")

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add a deterministic shard ID like `assign`, without the sort, for operations that never hold a shard in memory.

        Shards are assigned by row content and partition ID, so only duplicates within a partition stay together.
        """
        if not self.oversized_keys:
            return rows.withColumn(self.name, F.lit(0))
        shard_id = F.pmod(
            F.hash(_content_hash_if_oversized(rows), F.spark_partition_id()), "_shards"
        )
        return self._with_counts(rows).withColumn(self.name, shard_id).drop("_shards")

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per shard of its key."""
        if not self.oversized_keys:
            return rows.withColumn(self.name, F.lit(0))
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
        return self._with_counts(rows).withColumn(self.name, shard_ids).drop("_shards")

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join, salting oversized keys. `lookup` should have few rows per key."""
        if self.oversized_keys:
            joined_df = self.spread(rows).join(
                self.replicate(lookup), [*self.keys, self.name], how
            )
        else:
            joined_df = rows.join(lookup, self.keys, how)
        lookup_cols = [
            column
            for column in joined_df.columns
            if column not in (*rows.columns, self.name)
        ]
        return joined_df.select(*rows.columns, *lookup_cols)

    @cached_property
    def _shard_counts(self) -> _ShardCounts:
        """The hash and shard count of each oversized key. Keys with colliding hashes share a shard count."""
        num_shards = F.greatest(
            F.ceil(F.col("count") / self._max_rows), F.lit(self._min_shards)
        ).cast("int")
        # A hash is never null, so a null key identifies the rollup's grand total.
        key_counts = (
            self._rows.select(F.xxhash64(*self.keys).alias("_key"))
            .rollup("_key")
            .count()
        )
        oversized_df = key_counts.where(
            F.isnull("_key") | (F.col("count") > self._max_rows)
        ).withColumn("_shards", num_shards)
        collected = oversized_df.limit(MAX_BROADCAST_KEYS + 2).toArrow()
        num_rows = pc.max(collected["count"]).as_py() or 0
        num_keys = pc.count(collected["_key"]).as_py()
        overflow_df = None
        if num_keys > MAX_BROADCAST_KEYS:
            oversized_df = checkpoint(oversized_df)
            num_rows, num_keys = oversized_df.agg(
                F.max("count"), F.count("_key")
            ).first()
            should_broadcast = F.col("count") > num_rows / MAX_BROADCAST_KEYS
            collected = oversized_df.where(should_broadcast).toArrow()
            overflow_df = oversized_df.where(~should_broadcast).drop("count")
        _log.info(
            "%d values of %s have more than %d rows",
            num_keys,
            ", ".join(self.keys),
            self._max_rows,
        )
        return _ShardCounts(
            num_rows, num_keys, collected.drop_columns("count").drop_null(), overflow_df
        )

    @cached_property
    def _any_whole(self) -> bool:
        """Whether any key fits in a single task. Reads only the key columns, which may avoid a full scan."""
        return not self._where(self._rows.select(self.keys), oversized=False).isEmpty()

    @cached_property
    def _largest(self) -> DataFrame:
        return F.broadcast(
            self._rows.sparkSession.createDataFrame(self._shard_counts.largest)
        )

    def _where(self, rows: DataFrame, oversized: bool) -> DataFrame:
        counts = self._shard_counts
        if counts.others is None and counts.keys <= _MAX_LITERAL_KEYS:
            return rows.where(
                F.xxhash64(*self.keys).isin(counts.largest["_key"].to_pylist())
                == oversized
            )
        return (
            self._with_counts(rows)
            .where((F.col("_shards") > 1) == oversized)
            .drop("_shards")
        )

    def _with_counts(self, rows: DataFrame) -> DataFrame:
        def join_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
            return df.join(
                counts, F.xxhash64(*self.keys) == F.col("_key"), "left"
            ).drop("_key")

        rows = join_counts(rows, self._largest)
        if (overflow_df := self._shard_counts.others) is not None:
            unmatched_df = rows.where(F.isnull("_shards")).drop("_shards")
            rows = rows.where(F.isnotnull("_shards")).union(
                join_counts(unmatched_df, overflow_df)
            )
        return rows.fillna({"_shards": 1})


def _content_hash_if_oversized(rows: DataFrame) -> Column:
    hashable_cols = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.when(F.col("_shards") > 1, F.xxhash64(*hashable_cols))


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using `Shards.join`. The join keys of `rows` are scanned twice, so they should be cheap to read."""
    return Shards(rows, keys).join(rows, lookup, how)

"""Tables in Spark's native partitioned layout, so incremental updates touch only the affected partitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.functions.times import utc_day
from oddspend.sources.tables import Table

# Default number of hash buckets for tables partitioned by vendor.
VENDOR_BUCKETS = 16

# Range partitions wrap around at this limit, so sparse ids cannot create millions of partitions.
_MAX_RANGES = 4096


@dataclass(frozen=True)
class Partitioned:
    """A table whose partition `column` is derived from the `value` expression and hidden from callers."""

    table: Table
    column: str
    value: Column

    @classmethod
    def by_day(cls, table: Table, timestamp_col: str) -> "Partitioned":
        """Partition by the UTC date of a non-null timestamp column."""
        return cls(table, f"{timestamp_col}_day", utc_day(timestamp_col))

    @classmethod
    def by_hash(
        cls, table: Table, key: str, num_buckets: int = VENDOR_BUCKETS
    ) -> "Partitioned":
        """Hash-partition by `key` into `num_buckets` partitions."""
        return cls(
            table,
            f"{key}_hash_{num_buckets}",
            F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int"),
        )

    @classmethod
    def by_range(cls, table: Table, key: str, range_size: int) -> "Partitioned":
        """Range-partition by an integer key, with `range_size` consecutive values per range."""
        return cls(
            table,
            f"{key}_range_{range_size}",
            F.expr(f"int(pmod(`{key}` div {range_size:d}, {_MAX_RANGES}))"),
        )

    def create_if_absent(self, build: Callable[[], DataFrame]) -> None:
        """Create the table from `build()`, or repartition an existing table if its partitioning differs."""
        if not self.table.exists():
            self.table.replace(self._placed(build()), partition_by=self.column)
        elif self.column not in (df := self.table.read()).columns:
            stale_columns = [
                name
                for name in df.columns
                if name.rstrip(digits) == self.column.rstrip(digits)
            ]
            self.table.replace(
                self._placed(df.drop(*stale_columns)), partition_by=self.column
            )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values for the rows in `df`."""
        return [value for (value,) in df.select(self.value).distinct().collect()]

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """The rows of some partitions, or of all."""
        df = (
            self.table.read()
            if partitions is None
            else self.table.read_partitions(self.column, partitions)
        )
        return df.drop(self.column)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self.table.append(self._placed(df), self.column)

    def replace(self, partitions: Sequence, df: DataFrame) -> None:
        """Overwrite only the given partitions. Every row in `df` must belong to one of them."""
        if self.table.exists():
            self.table.replace_partitions(self._placed(df), self.column, partitions)
        else:
            self.append(df)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert a materialized DataFrame that is unique on `keys`. A key must never move between partitions."""
        if self.table.exists():
            partitions = self.partitions_of(df)
            self.replace(
                partitions,
                df.unionByName(self.read(partitions).join(df, list(keys), "left_anti")),
            )
        else:
            self.append(df)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, self.value)

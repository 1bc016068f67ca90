"""Directory-based and catalog tables that jobs read and write.

A name containing a slash is a directory. It holds only the current data, so any reader of its format can read it.
Overwrites are staged next to the table and swapped in by renaming, so a job can overwrite the table it is reading.
An interrupted swap is completed on the next access. Replaced data is archived, never deleted.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddspend.session import temporary_setting
from oddspend.sources.files import HadoopFileSystem
from oddspend.sources.scratch import new_scratch_path

_COMMIT_MARKER = "_REPLACED_BY"


class Table(ABC):
    """A named, single-writer table, optionally partitioned by one integer or date column."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        format: str | None = None,
        options: Mapping | None = None,
    ):
        self.spark = spark
        self.name = name.rstrip("/")
        self.format = format
        self.options = dict(options or {})

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists and can be read."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current contents."""

    @abstractmethod
    def replace_in_turns(
        self,
        batches: Iterable[DataFrame],
        run_id: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Like `replace`, but write one or more batches sequentially and commit them together."""

    @abstractmethod
    def append(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows, creating the table if it does not exist."""

    @abstractmethod
    def stamp(self) -> str:
        """Return the commit marker, which changes on every overwrite but not on append."""

    def replace(
        self, df: DataFrame, run_id: str | None = None, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the data and schema, record the run id, and return the saved rows."""
        return self.replace_in_turns([df], run_id, partition_by)

    def read_partitions(self, column: str, values: Sequence) -> DataFrame:
        """Read the partitions where `column` is in `values`."""
        return self.read().where(F.col(column).isin(values))

    def replace_partitions(self, df: DataFrame, column: str, values: Sequence) -> None:
        """Atomically overwrite the partitions where `column` is in `values`."""
        self.replace(
            self.read().where(~F.col(column).isin(values)).unionByName(df),
            partition_by=column,
        )

    def replaced_by(self) -> str | None:
        """Return the run id recorded by the last overwrite, if any."""
        return self.stamp().partition(" ")[2] or None

    def read_or_create(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first creating it from `build()` if it does not exist."""
        return self.read() if self.exists() else self.replace(build())

    def add_column_if_absent(self, column: str, data_type: str) -> None:
        """Rewrite the table with an additional all-null column, unless that column already exists."""
        if column.lower() not in map(str.lower, self.read().columns):
            self.replace(
                self.read().withColumn(column, F.lit(None).cast(data_type)),
                self.replaced_by(),
            )

    def _writer(
        self, df: DataFrame, partition_by: str | None = None
    ) -> DataFrameWriter:
        """Build a writer, rebalancing partitioned output to avoid small files and split skewed partitions."""
        writer = (
            df.hint("rebalance", partition_by).write.partitionBy(partition_by)
            if partition_by
            else df.write
        )
        return writer.options(**self.options)


class FolderTable(Table):
    """A directory of files in any Spark `format` (Parquet by default). Requires a file system with atomic renames.

    Data is staged under NAME.staging and moved to NAME.next for the swap. Old data is archived under NAME.replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        format: str | None = None,
        options: Mapping | None = None,
    ):
        super().__init__(spark, name, format or "parquet", options)
        self._files = HadoopFileSystem(spark, self.name)
        self._written_schema: StructType | None = None

    def exists(self) -> bool:
        self._finish_swap()
        return self._files.has_content(self.name)

    def read(self, schema: str | None = None) -> DataFrame:
        """Read the table with the given `schema`, or with its own schema by default."""
        self._finish_swap()
        return self.spark.read.load(
            self.name, self.format, schema or self._written_schema, **self.options
        )

    def read_partitions(self, column: str, values: Sequence) -> DataFrame:
        """Read partitions by path to avoid a full file listing. If none exist, use any partition for the schema."""
        self._finish_swap()
        existing = list(
            filter(
                self._files.exists,
                (f"{self.name}/{column}={value}" for value in values),
            )
        )
        paths = existing or next(
            f"{self.name}/{entry}"
            for entry in self._files.entries(self.name)
            if "=" in entry
        )
        df = self.spark.read.load(
            paths, self.format, self._written_schema, basePath=self.name, **self.options
        )
        return df.where(F.col(column).isin(values))

    def stream(self, schema: str, **options) -> DataFrame:
        """Read an append-only table as a stream."""
        self._finish_swap()
        parent, _, basename = self.name.rpartition("/")
        options = {**self.options, **options, "recursiveFileLookup": True}
        # Spark can stream from a single file only if the path is a glob pattern.
        return self.spark.readStream.load(
            f"{parent}/{{{basename}}}", self.format, schema, **options
        )

    def replace_in_turns(
        self,
        batches: Iterable[DataFrame],
        run_id: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        self._swap_in(batches, partition_by, _new_commit_marker(run_id))
        return self.read()

    def replace_partitions(self, df: DataFrame, column: str, values: Sequence) -> None:
        if values:
            self._swap_in([df], column, _new_commit_marker(), values)

    def append(self, df: DataFrame, partition_by: str | None = None) -> None:
        if self.exists():
            self._writer(df, partition_by).save(self.name, self.format, "append")
        else:
            self._swap_in([df], partition_by, stamp="")

    def stamp(self) -> str:
        self._finish_swap()
        return self._files.read_text(f"{self.name}/{_COMMIT_MARKER}") or ""

    def _swap_in(
        self,
        batches: Iterable[DataFrame],
        partition_by: str | None,
        stamp: str,
        partitions: Sequence = (),
    ) -> None:
        self._finish_swap()
        staging_dir = f"{self.name}.staging/{uuid4().hex}"
        for df in batches:
            self._writer(df, partition_by).save(staging_dir, self.format, "append")
        if partition_by:
            # Spark skips empty partitions. Write an empty file to overwrite the old data and preserve the schema.
            written_values = {
                entry.partition("=")[2] for entry in self._files.entries(staging_dir)
            } - {""}
            default_value = (
                "1970-01-01" if dict(df.dtypes)[partition_by] == "date" else "0"
            )
            for value in (
                set(map(str, partitions)) or written_values or {default_value}
            ) - written_values:
                self._writer(df.drop(partition_by).limit(0)).save(
                    f"{staging_dir}/{partition_by}={value}", self.format
                )
        self._files.write_text(f"{staging_dir}/{_COMMIT_MARKER}", stamp)
        self._files.move(
            staging_dir,
            f"{self.name}.next-parts" if partitions else f"{self.name}.next",
        )
        self._written_schema = df.schema
        self._finish_swap()

    def _finish_swap(self) -> None:
        """Complete any pending swap. Each step is a single rename, so it is safe to retry after any interruption."""
        next_table = f"{self.name}.next"
        next_parts = f"{self.name}.next-parts"
        archive_dir = f"{self.name}.replaced/{uuid4().hex}"
        if self._files.exists(next_table):
            self._swap(next_table, self.name, archive_dir)
        if self._files.exists(next_parts):
            for entry in self._files.entries(next_parts):
                self._swap(
                    f"{next_parts}/{entry}",
                    f"{self.name}/{entry}",
                    f"{archive_dir}/{entry}",
                )
            self._files.move(next_parts, f"{archive_dir}/_swapped")

    def _swap(self, new_path: str, current_path: str, archive_path: str) -> None:
        if self._files.exists(current_path):
            self._files.move(current_path, archive_path)
        self._files.move(new_path, current_path)


class CatalogTable(Table):
    """A table in the session catalog, stored in the given `format` or the session's default.

    New data is renamed to NAME_swapping_in for the swap. Old data is archived as NAME_before_<random suffix>.
    """

    def exists(self) -> bool:
        self._finish_swap()
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        self._finish_swap()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def replace_in_turns(
        self,
        batches: Iterable[DataFrame],
        run_id: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        self._finish_swap()
        staging_table = f"{self.name}_staging_{uuid4().hex[:8]}"
        commit_marker = _new_commit_marker(run_id)
        # Catalog-managed partitions could still point to their old locations after the table is renamed.
        for df in batches:
            with temporary_setting(
                df.sparkSession, "spark.sql.hive.manageFilesourcePartitions", "false"
            ):
                self._writer(df, partition_by).saveAsTable(
                    staging_table, self.format, "append"
                )
        self._alter(
            staging_table, f"SET TBLPROPERTIES ('{_COMMIT_MARKER}' = '{commit_marker}')"
        )
        self._rename(staging_table, f"{self.name}_swapping_in")
        return self.read()

    def append(self, df: DataFrame, partition_by: str | None = None) -> None:
        self._finish_swap()
        self._writer(df, partition_by).saveAsTable(self.name, self.format, "append")

    def stamp(self) -> str:
        if not self.exists():
            return ""
        properties = self.spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:table)", {"table": self.name}
        )
        return dict(properties.collect()).get(_COMMIT_MARKER, "")

    def _finish_swap(self) -> None:
        if self.spark.catalog.tableExists(f"{self.name}_swapping_in"):
            if self.spark.catalog.tableExists(self.name):
                self._rename(self.name, f"{self.name}_before_{uuid4().hex[:8]}")
            self._rename(f"{self.name}_swapping_in", self.name)

    def _rename(self, table: str, new_name: str) -> None:
        self._alter(table, "RENAME TO IDENTIFIER(:new)", new=new_name)

    def _alter(self, table: str, action: str, **params: str) -> None:
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) {action}", {"table": table, **params}
        )


def open_table(
    spark: SparkSession,
    name: str,
    format: str | None = None,
    options: Mapping | None = None,
) -> Table:
    """Open a directory-based or catalog table with the given Spark format `options`. It need not exist yet."""
    return (FolderTable if "/" in name else CatalogTable)(spark, name, format, options)


def open_output_table(
    spark: SparkSession, name: str | None, label: str, format: str | None = None
) -> Table:
    """Open the named table, or a new table in the shared scratch directory if no name is given."""
    return open_table(spark, name or new_scratch_path(spark, label), format)


def qualify_table_name(namespace: str, table: str) -> str:
    """Qualify a table name with a directory path or a catalog schema."""
    return (
        f"{namespace.rstrip('/')}/{table}"
        if "/" in namespace
        else f"{namespace}.{table}"
    )


def _new_commit_marker(run_id: str | None = None) -> str:
    if run_id is not None and not re.fullmatch(r"[A-Za-z0-9_.-]+", run_id):
        raise ValueError(
            f"A run id holds only letters, digits, '_', '.' and '-', not {run_id!r}"
        )
    return f"{uuid4().hex} {run_id or ''}"

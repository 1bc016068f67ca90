"""Read input tables as streams and process their micro-batches with idempotent handlers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from oddspend.operators.incremental import KeyFilter
from oddspend.sources.dataset import open_input_table, load_stream
from oddspend.sources.files import HadoopFileSystem
from oddspend.sources.partitions import Partitioned
from oddspend.sources.scratch import checkpoint, new_scratch_path
from oddspend.sources.tables import FolderTable, Table


class Stream:
    """A streaming job that stores its tables and checkpoints together in the `output` directory."""

    def __init__(self, spark: SparkSession, output: str | None):
        self.spark = spark
        self.output = (output or new_scratch_path(spark, "stream")).rstrip("/")

    def table(self, name: str) -> Table:
        """Return the named table in the job's output directory."""
        return FolderTable(self.spark, f"{self.output}/{name}")

    def source(self, data_dir: str, name: str) -> DataFrame:
        """Stream an input table. Fail if it was overwritten since the first run, as its rows would be reprocessed."""
        fs = HadoopFileSystem(self.spark, self.output)
        marker_path = f"{self.output}/{name}_source"
        commit_marker = open_input_table(self.spark, data_dir, name).stamp()
        if not fs.exists(marker_path):
            fs.write_text(marker_path, commit_marker)
        if fs.read_text(marker_path) != commit_marker:
            raise RuntimeError(
                f"{name} was replaced after this stream began to read it; start again with a new output"
            )
        return load_stream(self.spark, data_dir, name)

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], None],
        target: Table,
    ) -> None:
        """Call `process_batch` on every available micro-batch. For aggregations, it receives only the updated rows.

        If no data has ever arrived, it is called with an empty batch so that `target` is still created.
        """
        (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _: process_batch(batch_df))
            .option("checkpointLocation", f"{target.name}_progress")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
        if not target.exists():
            process_batch(self.spark.createDataFrame([], stream_df.schema))


def filter_new_rows(batch_df: DataFrame, target: Partitioned, key: str) -> DataFrame:
    """Deduplicate the batch and return the rows whose key is not yet in the target.

    Redelivered rows are identical to the originals, so only the batch's own partitions need to be checked.
    """
    deduplicated_df = checkpoint(batch_df.distinct())
    if not target.table.exists():
        return deduplicated_df
    existing_df = KeyFilter(deduplicated_df, [key]).possible_matches(
        target.read(target.partitions_of(deduplicated_df))
    )
    return checkpoint(deduplicated_df.join(existing_df, key, "left_anti"))

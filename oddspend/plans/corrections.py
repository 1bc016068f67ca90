"""Jobs that incrementally apply order_changes to persisted tables, recomputing only the affected data.

Only the latest change per line is applied: a delete removes the line, and any other operation upserts it. Line tables
are partitioned, and path-based tables rewrite only the affected partitions. Updates to each target are atomic and
idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.vectors import DIMENSIONS
from oddspend.models.embedders import Embedder, LoggedEmbedder
from oddspend.models.judges import Judge, LoggedJudge, first_success
from oddspend.operators.changes import (
    apply_changes,
    latest_changes_per_line,
    affected_vendors,
)
from oddspend.operators.detector import Detector
from oddspend.operators.incremental import split_by_key
from oddspend.operators.judging import (
    call_judge,
    flagged_vendor_lists,
    diff_vendor_lists,
    with_verdicts,
)
from oddspend.operators.scoring import score, drop_score_columns
from oddspend.sources.dataset import load, load_embedded
from oddspend.sources.partitions import VENDOR_BUCKETS, Partitioned
from oddspend.sources.schemas import ERROR
from oddspend.sources.scratch import checkpoint
from oddspend.sources.tables import open_output_table


def merge_order_changes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    embedder: Embedder | None = None,
    lines_per_partition: int = 10_000_000,
) -> DataFrame:
    """Merge the changes into the embedded table, re-embedding only lines whose text is new.

    A missing `target` is initialized from embedded_orders. It is range-partitioned by line_id,
    so corrections to recent lines do not rewrite older partitions.
    """
    table = Partitioned.by_range(
        open_output_table(spark, target, "embedded"), "line_id", lines_per_partition
    )
    table.create_if_absent(lambda: load(spark, data_dir, "embedded_orders"))
    changes = latest_changes_per_line(load(spark, data_dir, "order_changes"))
    embedder = embedder or LoggedEmbedder(load(spark, data_dir, "embedding_replies"))
    affected_partitions = table.partitions_of(changes)
    table.replace(
        affected_partitions,
        apply_changes(table.read(affected_partitions), changes, embedder),
    )
    return table.read()


def rescore_changed_vendors(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    embedder: Embedder | None = None,
    dimensions: int = DIMENSIONS,
    buckets: int = VENDOR_BUCKETS,
) -> DataFrame:
    """Merge the changes into the scored table, refitting only vendors with inserted, updated or deleted lines.

    The result matches a full rescore of the merged lines, and `rescored` marks the lines of refitted vendors.
    A missing `target` is initialized by scoring embedded_orders. It is hash-partitioned by vendor;
    set `buckets` higher than the number of vendors affected per run.
    """
    scored_table = _open_scored_table(spark, data_dir, target, dimensions, buckets)
    vendors = _rescore_changed_vendors(
        spark, data_dir, scored_table, embedder, dimensions
    )
    lines = scored_table.read().select("line_id", "vendor_name", ERROR, "is_anomaly")
    rescored_df, unchanged_df = split_by_key(lines, vendors, "vendor_name")
    result = rescored_df.withColumn("rescored", F.lit(True)).unionByName(
        unchanged_df.withColumn("rescored", F.lit(False))
    )
    return result.select("line_id", "vendor_name", "rescored", ERROR, "is_anomaly")


def refresh_vendor_verdicts(
    spark: SparkSession,
    data_dir: str,
    scored: str | None = None,
    verdicts: str | None = None,
    embedder: Embedder | None = None,
    judge: Judge | None = None,
    dimensions: int = DIMENSIONS,
    buckets: int = VENDOR_BUCKETS,
) -> DataFrame:
    """Propagate the changes to the verdict table, calling the judge only for new or changed product lists.

    Each vendor flagged before or after the changes has an `action`: 'added' and 'rejudged' (product list changed)
    vendors get a new verdict, 'kept' vendors retain theirs, and 'withdrawn' vendors are deleted from the table.
    Missing tables are initialized from embedded_orders. If no judge is given, the initial load uses each vendor's
    earliest successful reply in judge_replies, and the refresh uses the latest.
    """
    reply_log = load(spark, data_dir, "judge_replies")
    scored_table = _open_scored_table(spark, data_dir, scored, dimensions, buckets)
    verdict_table = open_output_table(spark, verdicts, "verdicts")

    def read_product_lists() -> DataFrame:
        return flagged_vendor_lists(scored_table.read()).select("vendor", "products")

    def fetch_verdicts(product_lists: DataFrame, judge: Judge) -> DataFrame:
        replies = checkpoint(call_judge(product_lists, judge))
        call_id = (
            F.when(F.isnull("error"), F.col("call_id"))
            if "call_id" in replies.columns
            else F.lit(None)
        )
        return with_verdicts(replies.withColumn("call_id", call_id.cast("bigint")))

    initial_judge = judge or LoggedJudge(reply_log, choose=first_success)
    existing_df = verdict_table.read_or_create(
        lambda: fetch_verdicts(checkpoint(read_product_lists()), initial_judge)
    )
    _rescore_changed_vendors(spark, data_dir, scored_table, embedder, dimensions)

    diff_df = checkpoint(diff_vendor_lists(existing_df, read_product_lists()))
    unchanged_df = existing_df.join(
        diff_df.where("action = 'kept'"), "vendor", "left_semi"
    )
    new_df = fetch_verdicts(
        diff_df.where("action IN ('added', 'rejudged')").drop("action"),
        judge or LoggedJudge(reply_log),
    )
    updated_df = verdict_table.replace(
        unchanged_df.unionByName(new_df, allowMissingColumns=True)
    )
    verdicts_df = updated_df.select(
        "vendor", "products", "call_id", "is_outlier", "reason", "outlier_item"
    )
    return diff_df.select("vendor", "action").join(verdicts_df, "vendor", "left")


def _open_scored_table(
    spark: SparkSession, data_dir: str, name: str | None, dimensions: int, buckets: int
) -> Partitioned:
    scored_table = Partitioned.by_hash(
        open_output_table(spark, name, "scored"), "vendor_name", buckets
    )
    scored_table.create_if_absent(
        lambda: score(
            load_embedded(spark, data_dir, dimensions), Detector(dimensions=dimensions)
        )
    )
    return scored_table


def _rescore_changed_vendors(
    spark: SparkSession,
    data_dir: str,
    scored: Partitioned,
    embedder: Embedder | None,
    dimensions: int,
) -> DataFrame:
    """Apply the changes to the scored table and return the refitted vendors."""
    changes = latest_changes_per_line(load(spark, data_dir, "order_changes"))
    embedder = embedder or LoggedEmbedder(
        load(spark, data_dir, "embedding_replies"), dimensions
    )
    vendors = affected_vendors(scored.read(), changes)
    affected_partitions = scored.partitions_of(vendors)
    lines = scored.read(affected_partitions)
    stale_df, unchanged_df = split_by_key(lines, vendors, "vendor_name")
    merged_df = checkpoint(
        apply_changes(drop_score_columns(stale_df), changes, embedder)
    )
    scored.replace(
        affected_partitions,
        unchanged_df.unionByName(
            score(merged_df, Detector(dimensions=dimensions))
        ).select(lines.columns),
    )
    return vendors

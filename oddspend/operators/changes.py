"""Change data capture (CDC): apply inserts, updates and deletes to embedded lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.models.embedders import Embedder
from oddspend.operators.embedding import EMBEDDING_INPUT_COLUMNS, embed
from oddspend.operators.incremental import KeyFilter
from oddspend.operators.ordering import get_latest_by_key
from oddspend.sources.schemas import require_columns
from oddspend.sources.scratch import checkpoint


def latest_changes_per_line(changes: DataFrame) -> DataFrame:
    """Return the latest change for each line, regardless of arrival order."""
    require_columns(
        changes,
        "change_id bigint, op string, changed_at timestamp, line_id bigint",
        "merging",
    )
    return checkpoint(
        get_latest_by_key(changes, ["line_id"], ["changed_at", "change_id"])
    )


def apply_changes(
    lines: DataFrame, changes: DataFrame, embedder: Embedder
) -> DataFrame:
    """Merge the output of `latest_changes_per_line` into materialised embedded lines.

    Only new lines and lines whose embedding inputs changed are sent to the embedder.
    """
    key_filter = KeyFilter(changes, ["line_id"])
    change = F.col("_change")
    # Wrap the embedding inputs in a struct for null-safe comparison.
    existing_lines = key_filter.possible_matches(lines).withColumn(
        "_wording", F.struct(*EMBEDDING_INPUT_COLUMNS)
    )
    changes = changes.withColumn("_wording", F.struct(*EMBEDDING_INPUT_COLUMNS))

    lines_to_embed = changes.where(F.col("op") != "delete").join(
        existing_lines, ["line_id", "_wording"], "left_anti"
    )
    embedded = embed(checkpoint(lines_to_embed), embedder)

    update_columns = [column for column in lines.columns if column in changes.columns]
    retained_lines = (
        existing_lines.join(
            changes.select("line_id", F.struct("*").alias("_change")), "line_id", "left"
        )
        .where(
            change.isNull()
            | ((change["op"] != "delete") & (change["_wording"] == F.col("_wording")))
        )
        .withColumns(
            {
                column: F.nvl2(change, change[column], column)
                for column in update_columns
            }
        )
    )
    merged_lines = retained_lines.unionByName(
        embedded, allowMissingColumns=True
    ).select(lines.columns)
    return key_filter.certain_misses(lines).unionByName(merged_lines)


def affected_vendors(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the vendors with a line added, removed or updated by the output of `latest_changes_per_line`."""
    before = (
        KeyFilter(changes, ["line_id"])
        .possible_matches(lines)
        .join(changes, "line_id", "left_semi")
    )
    after = changes.where(F.col("op") != "delete")
    return checkpoint(
        before.select("vendor_name").union(after.select("vendor_name")).distinct()
    )

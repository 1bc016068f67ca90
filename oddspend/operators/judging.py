"""Build product lists from scored lines, send them to a judge, and parse its replies into verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.metrics import total
from oddspend.functions.replies import parse_reply
from oddspend.models.judges import Judge, judge_metadata_columns
from oddspend.operators.scoring import resolve_score_column
from oddspend.operators.shards import salted_join
from oddspend.sources.schemas import require_columns


def vendor_lists(lines: DataFrame) -> DataFrame:
    """Return each vendor's line_count, flagged_lines (0 if unscored) and sorted, distinct `products`.

    Rows are first aggregated by (vendor, product), so a vendor's task receives only one row per product.
    Use `pack_products` if a vendor's product list may be too large for a single row.
    """
    is_anomaly = F.col("is_anomaly") if "is_anomaly" in lines.columns else F.lit(False)
    return (
        lines.where(F.isnotnull("vendor_name"))
        .groupBy(F.col("vendor_name").alias("vendor"), "psg_description")
        .agg(F.count("*").alias("lines"), F.count_if(is_anomaly).alias("flagged"))
        .groupBy("vendor")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("flagged").alias("flagged_lines"),
            F.sort_array(F.collect_list("psg_description")).alias("products"),
        )
    )


def lines_to_judge(
    scored: DataFrame,
    group_column: str = "vendor_name",
    product_column: str = "psg_description",
) -> DataFrame:
    """Return all lines in groups with a flagged line, as vendor_name, psg_description and is_anomaly.

    `scored` should be materialised. Filters on the group flag added by `score` if present, and falls back
    to a semi join for output from other detectors.
    """
    flag_column = resolve_score_column(scored, "is_anomaly")
    group_flag_column = resolve_score_column(scored, "group_flagged")
    require_columns(
        scored,
        f"`{group_column}` string, `{product_column}` string, {flag_column} boolean",
        "judging",
    )
    lines = (
        scored.where(group_flag_column)
        if group_flag_column in scored.columns
        else scored
    )
    lines = lines.select(group_column, product_column, flag_column).toDF(
        "vendor_name", "psg_description", "is_anomaly"
    )
    if group_flag_column in scored.columns:
        return lines
    return salted_join(
        lines,
        lines.where("is_anomaly").select("vendor_name").distinct(),
        ["vendor_name"],
        "left_semi",
    )


def flagged_vendor_lists(scored: DataFrame) -> DataFrame:
    """Return `vendor_lists` for vendors with a flagged line, including all their products as context for the judge."""
    return vendor_lists(lines_to_judge(scored))


def flagged_products(
    scored: DataFrame,
    group_column: str = "vendor_name",
    product_column: str = "psg_description",
) -> DataFrame:
    """Summarise the flagged products in each group.

    Returns the group key, `has_anomaly`, `outlier_rows` (the number of flagged lines with a non-null product)
    and `outlier_products` (the sorted, distinct products on those lines).
    """
    is_anomaly = F.col(resolve_score_column(scored, "is_anomaly"))
    return (
        scored.groupBy(
            group_column,
            is_anomaly.alias("_flag"),
            F.when(is_anomaly, F.col(product_column)).alias("_product"),
        )
        .agg(F.count("*").alias("_lines"))
        .groupBy(group_column)
        .agg(
            F.max("_flag").alias("has_anomaly"),
            total(F.when(F.isnotnull("_product"), F.col("_lines"))).alias(
                "outlier_rows"
            ),
            F.sort_array(F.collect_list("_product")).alias("outlier_products"),
        )
    )


def diff_vendor_lists(before: DataFrame, after: DataFrame) -> DataFrame:
    """For each vendor in either input, return its new `products` and the `action` needed to update its verdict."""
    action = (
        F.when(F.isnull("judged"), "added")
        .when(F.isnull("products"), "withdrawn")
        .when(F.col("judged") == F.col("products"), "kept")
        .otherwise("rejudged")
    )
    joined = before.selectExpr("vendor", "products AS judged").join(
        after.select("vendor", "products"), "vendor", "full"
    )
    return joined.select("vendor", action.alias("action"), "products")


def call_judge(product_lists: DataFrame, judge: Judge) -> DataFrame:
    """Add the judge's raw `response` or `error`, plus its name and version. Save the result before parsing it."""
    require_columns(product_lists, "vendor string, products array<string>", "the judge")
    return judge.answer(product_lists).withColumns(judge_metadata_columns(judge))


def with_verdicts(replies: DataFrame) -> DataFrame:
    """Parse `response` into is_outlier, reason and outlier_item columns. All are null if parsing fails."""
    return replies.withColumn("_reply", parse_reply("response")).select(
        *replies.columns,
        "_reply.is_outlier",
        "_reply.reason",
        F.col("_reply.outliers").alias("outlier_item"),
    )


def combine_batch_verdicts(vendors: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Aggregate batch verdicts into one verdict per vendor. `vendors` must be deduplicated.

    A batch with a null verdict counts as failed. If any batch reports an outlier, `is_outlier` is 1 regardless
    of failures, `outlier_item` holds the sorted, distinct items from all such batches, and `reason` comes from
    the first. `is_outlier` is 0 only if the vendor has at least one batch and every batch returned 0.
    Otherwise `is_outlier` and `outlier_item` are null.
    """
    is_outlier = F.col("is_outlier") == 1
    combined = verdicts.groupBy("vendor").agg(
        F.count("*").alias("batch_count"),
        F.count_if(F.isnull("is_outlier")).alias("failed_batches"),
        F.max("is_outlier").alias("is_outlier"),
        F.flatten(F.collect_list(F.when(is_outlier, F.col("outlier_item")))).alias(
            "outlier_item"
        ),
        F.min_by("reason", F.when(is_outlier, F.col("batch_no"))).alias("reason"),
    )
    has_verdict = is_outlier | (F.col("failed_batches") == 0)
    items = F.sort_array(F.array_distinct(F.array_compact("outlier_item")))
    return (
        vendors.join(combined, "vendor", "left")
        .withColumns(
            {
                "is_outlier": F.when(has_verdict, F.col("is_outlier")),
                "outlier_item": F.when(has_verdict, items),
            }
        )
        .fillna(0, ["batch_count", "failed_batches"])
    )


def upsert_verdicts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert verdicts by vendor, adding the `action` taken and, for updated rows, the `previous_verdict`."""
    fields = F.struct(*(column for column in incoming.columns if column != "vendor"))
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("updated")
    )
    return (
        current.select("vendor", fields.alias("old"))
        .join(incoming.select("vendor", fields.alias("new")), "vendor", "full")
        .withColumns(
            {
                "now": F.coalesce(new, old),
                "previous_verdict": F.when(new.isNotNull(), old.is_outlier),
            }
        )
        .select("vendor", action.alias("action"), "now.*", "previous_verdict")
    )

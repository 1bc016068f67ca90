"""Reports on the anomaly detector's results.

Each report reads the `scored` table written by `score_orders`, or scores embedded_orders if no table is given.
Unscored lines are treated as not flagged, and lines without a vendor are excluded. Where supported, `group` and
`product` override the vendor and description columns.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddspend.functions.metrics import total
from oddspend.functions.replies import extract_flagged_names
from oddspend.functions.text import loose_name
from oddspend.functions.times import utc_month
from oddspend.models.judges import latest_vendor_replies
from oddspend.operators.detector import Detector
from oddspend.operators.judging import flagged_products
from oddspend.operators.scoring import score, resolve_score_column
from oddspend.operators.shards import Shards
from oddspend.sources.dataset import load
from oddspend.sources.schemas import ERROR
from oddspend.sources.tables import open_table

_MONEY_TYPE = "decimal(24,2)"
_VENDOR = "vendor_name"
_PRODUCT = "psg_description"


def anomaly_summary(
    spark: SparkSession, data_dir: str, scored: str | None = None, group: str = _VENDOR
) -> DataFrame:
    """Summarize a scoring run in one row, with total and flagged counts of vendors and lines."""
    return _count_lines_by_group(
        _load_scored_lines(spark, data_dir, scored, group=group), group
    ).agg(
        F.count("*").alias("total_vendors"),
        F.count_if(F.col("flagged_lines") > 0).alias("flagged_vendors"),
        total("line_count").alias("total_lines"),
        total("scored_lines").alias("scored_lines"),
        total("flagged_lines").alias("flagged_lines"),
    )


def flagged_vendors(
    spark: SparkSession, data_dir: str, scored: str | None = None, group: str = _VENDOR
) -> DataFrame:
    """List the vendors to send to the judge, with their total, scored and flagged line counts."""
    return _count_lines_by_group(
        _load_scored_lines(spark, data_dir, scored, group=group).where("group_flagged"),
        group,
    )


def vendor_anomaly_report(
    spark: SparkSession,
    data_dir: str,
    scored: str | None = None,
    group: str = _VENDOR,
    product: str = _PRODUCT,
) -> DataFrame:
    """Report each vendor's anomaly flag, flagged line count and flagged products.

    `outlier_rows` counts only flagged lines with a description, so it can be 0 for a flagged vendor.
    """
    return flagged_products(
        _load_scored_lines(spark, data_dir, scored, product, group=group),
        group,
        product,
    )


def vendor_product_flags(
    spark: SparkSession,
    data_dir: str,
    scored: str | None = None,
    group: str = _VENDOR,
    product: str = _PRODUCT,
) -> DataFrame:
    """Count lines by vendor, product and anomaly flag. A product with both flagged and unflagged lines has two rows."""
    lines = _load_scored_lines(spark, data_dir, scored, product, group=group)
    return lines.groupBy(group, product, "is_anomaly").agg(
        F.count("*").alias("line_count")
    )


def vendor_drilldown(
    spark: SparkSession, data_dir: str, vendor: str | None = None
) -> DataFrame:
    """Score one vendor (the largest by default) and return line counts and the maximum error per product."""
    lines = load(spark, data_dir, "embedded_orders")
    if vendor is None:
        counts = lines.where(F.isnotnull("vendor_name")).groupBy("vendor_name").count()
        vendor = next(
            (
                row.vendor_name
                for row in counts.orderBy(F.desc("count"), "vendor_name").take(1)
            ),
            None,
        )
    return (
        score(
            lines.where(F.col("vendor_name") == F.lit(vendor)), keep=["psg_description"]
        )
        .groupBy("psg_description", "vendor_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_anomaly").alias("flagged_lines"),
            F.max(ERROR).alias("max_error"),
        )
    )


def flagged_vendor_lines(
    spark: SparkSession, data_dir: str, scored: str | None = None
) -> DataFrame:
    """Extract the full purchase history of every vendor that has a flagged line, for auditors."""
    columns = [
        "line_id",
        "order_id",
        "vendor_name",
        "psg_description",
        "cost_centre",
        "amount",
        "ordered_at",
    ]
    return (
        _load_scored_lines(spark, data_dir, scored, *columns)
        .where("group_flagged")
        .select(*columns, "is_anomaly")
    )


def vendor_review_queue(
    spark: SparkSession, data_dir: str, scored: str | None = None, top_n: int = 5
) -> DataFrame:
    """Return each vendor's highest-error lines for review, including those left unflagged by a tie at the threshold.

    Lines are ranked by error rounded to six decimals, then by line_id. Lines with zero error are excluded.
    """
    columns = ["line_id", "psg_description", "amount"]
    # Spark also applies the rank limit before the shuffle, so each task emits at most `top_n` lines per vendor.
    rank_window = Window.partitionBy("vendor_name").orderBy(
        F.round(ERROR, 6).desc(), "line_id"
    )
    return (
        _load_scored_lines(spark, data_dir, scored, *columns)
        .where(F.col(ERROR) > 0)
        .select(
            "vendor_name",
            F.row_number().over(rank_window).alias("queue_rank"),
            *columns,
            ERROR,
            "is_anomaly"
        )
        .where(F.col("queue_rank") <= top_n)
    )


def monthly_flagged_spend(
    spark: SparkSession, data_dir: str, scored: str | None = None
) -> DataFrame:
    """Aggregate total and flagged spend by UTC order month and cost centre. Null keys become 'unknown'."""
    return (
        _load_scored_lines(
            spark, data_dir, scored, "ordered_at", "cost_centre", "amount"
        )
        .withColumn("order_month", utc_month("ordered_at"))
        .fillna("unknown", ["order_month", "cost_centre"])
        .groupBy("order_month", "cost_centre")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_anomaly").alias("flagged_lines"),
            total("amount").cast(_MONEY_TYPE).alias("total_amount"),
            total(F.when(F.col("is_anomaly"), F.col("amount")))
            .cast(_MONEY_TYPE)
            .alias("flagged_amount"),
        )
    )


def hybrid_line_findings(
    spark: SparkSession, data_dir: str, scored: str | None = None
) -> DataFrame:
    """Join the judge's verdicts to the lines of flagged vendors to show where the detector and judge agree.

    A line's `evidence` is 'detector' if the detector flagged it, 'judge' if the latest reply for its vendor flags
    its product (ignoring case and surrounding whitespace), or 'both'. Lines with neither are excluded.
    """
    judge_flags = latest_vendor_replies(load(spark, data_dir, "judge_replies")).select(
        F.col("vendor").alias("vendor_name"),
        F.explode(extract_flagged_names("response")).alias("item"),
        F.lit(True).alias("is_named"),
    )
    product_key = loose_name("psg_description")
    source = (
        open_table(spark, scored).read()
        if scored
        else load(spark, data_dir, "embedded_orders")
    )
    shards = Shards(source.withColumn("item", product_key), ["vendor_name", "item"])

    columns = ["line_id", "vendor_name", "psg_description", "amount"]
    lines = _load_scored_lines(spark, data_dir, scored, *columns).where("group_flagged")
    detector_flag = F.col("is_anomaly")
    judge_flag = F.col("is_named")
    evidence = (
        F.when(detector_flag & judge_flag, "both")
        .when(detector_flag, "detector")
        .when(judge_flag, "judge")
    )
    return (
        shards.join(
            lines.select(*columns, detector_flag, product_key.alias("item")),
            judge_flags,
            "left",
        )
        .select(*columns, evidence.alias("evidence"))
        .where(F.isnotnull("evidence"))
    )


def _load_scored_lines(
    spark: SparkSession,
    data_dir: str,
    table: str | None,
    *columns: str,
    group: str = _VENDOR
) -> DataFrame:
    """Load or compute scored lines with the group, the given columns, and errors and flags under standard names."""
    if not table:
        return score(load(spark, data_dir, "embedded_orders"), Detector(group), columns)
    lines = open_table(spark, table).read()
    score_cols = (
        F.col(resolve_score_column(lines, name)).alias(name)
        for name in (ERROR, "is_anomaly", "group_flagged")
    )
    return lines.select(*dict.fromkeys([*columns, group]), *score_cols)


def _count_lines_by_group(scored: DataFrame, group: str) -> DataFrame:
    return scored.groupBy(group).agg(
        F.count("*").alias("line_count"),
        F.count(ERROR).alias("scored_lines"),
        F.count_if("is_anomaly").alias("flagged_lines"),
    )

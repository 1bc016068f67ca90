"""Jobs that parse and validate the judge's reply log. Duplicate log entries for a call are counted once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddspend.functions.product_lists import parse_product_list
from oddspend.functions.replies import (
    is_json_object,
    extract_outlier_items,
    extract_flagged_names,
    parse_reply,
    strip_code_fence,
    verdict,
    schema_violations,
)
from oddspend.functions.text import loose_name
from oddspend.models.judges import successful_calls, latest_vendor_replies
from oddspend.operators.judging import with_verdicts
from oddspend.operators.ordering import get_latest_by_key
from oddspend.operators.shards import Shards
from oddspend.sources.dataset import load
from oddspend.sources.schemas import CALL_ORDER


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each call's raw response into typed columns, retaining rows that cannot be parsed.

    `status` is 'parsed' for exactly one strict JSON object, 'failed' for a call with an error, and 'unreadable'
    otherwise. is_outlier, reason and outliers are populated only for parsed responses.
    """
    has_error = F.isnotnull("error")
    status = (
        F.when(has_error, "failed")
        .when(F.isnull("reply"), "unreadable")
        .otherwise("parsed")
    )
    return (
        _calls(_load_judge_replies(spark, data_dir), "vendor", "model_version", "error")
        .withColumn("reply", F.when(~has_error, parse_reply("response")))
        .select("call_id", "vendor", "model_version", status.alias("status"), "reply.*")
    )


def reply_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each response against the schema given to the judge, to compare violations across versions.

    Returns one row per call and violation. Valid responses and failed calls produce no rows.
    """
    calls = _calls(
        successful_calls(_load_judge_replies(spark, data_dir)), "model_version"
    )
    return calls.select(
        "call_id",
        F.explode(schema_violations("response")).alias("violation"),
        "model_version",
    )


def recover_fenced_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover responses wrapped in a Markdown code fence, which would otherwise fail to parse.

    Returns one row per fenced response, with the inner text, whether it is parseable, and its verdict.
    """
    return (
        successful_calls(_load_judge_replies(spark, data_dir))
        .where(F.col("response").contains("```"))
        .select("call_id", strip_code_fence("response").alias("inner_text"))
        .dropna()
        .distinct()
        .withColumns(
            {
                "recovered": is_json_object("inner_text"),
                "is_outlier": verdict("inner_text"),
            }
        )
    )


def outlier_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each vendor's latest reply into one row per outlier product.

    Items are numbered from 1 in reply order. A vendor with no items gets a single row with item_no 0.
    """
    return (
        with_verdicts(latest_vendor_replies(_load_judge_replies(spark, data_dir)))
        .select(
            "vendor",
            F.posexplode_outer("outlier_item").alias("item_no", "item"),
            "is_outlier",
        )
        .withColumn("item_no", F.zeroifnull(F.col("item_no") + 1))
    )


def ungrounded_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers reported by the judge that are not in the request's product list.

    A `near_match` differs from a listed product only in case or surrounding whitespace; the rest are hallucinated.
    """
    call_log = successful_calls(_load_judge_replies(spark, data_dir))
    outliers = (
        _calls(call_log, "request_id", "model_version")
        .withColumn("named", extract_outlier_items("response"))
        .drop("response")
    )
    product_lists = load(spark, data_dir, "judge_requests").select(
        "request_id", parse_product_list().alias("products")
    )
    return (
        Shards(call_log, ["request_id"])
        .join(outliers, product_lists)
        .withColumn("item", F.explode(F.array_except("named", "products")))
        .withColumn(
            "near_match",
            F.array_contains(F.transform("products", loose_name), loose_name("item")),
        )
        .select("call_id", "item", "request_id", "model_version", "near_match")
    )


def most_named_outliers(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """Rank the products flagged by the judge by vendor count, ignoring case and surrounding whitespace."""
    sort_order = [F.desc("vendor_count"), "item"]
    return (
        latest_vendor_replies(_load_judge_replies(spark, data_dir))
        .select(F.explode(extract_flagged_names("response")).alias("item"))
        .where(F.col("item") != "")
        .groupBy("item")
        .agg(F.count("*").alias("vendor_count"))
        .orderBy(*sort_order)
        .limit(top)
        .select(
            "item",
            F.row_number().over(Window.orderBy(*sort_order)).alias("item_rank"),
            "vendor_count",
        )
    )


def judge_version_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise verdict agreement between judge versions, without requiring labels.

    Returns one row per pair of versions with verdicts on a shared request: `raised` counts changes from 0 to 1, and
    `cleared` from 1 to 0. Requests are pre-aggregated by verdict pattern, so versions are compared once per pattern.
    """
    keys = ["request_id", "model_version"]
    pattern_counts = (
        get_latest_by_key(
            successful_calls(_load_judge_replies(spark, data_dir)).drop("vendor"),
            keys,
            CALL_ORDER,
        )
        .groupBy("request_id")
        .agg(
            F.collect_list(
                F.struct("model_version", verdict("response").alias("verdict"))
            ).alias("votes")
        )
        .groupBy(
            F.sort_array(
                F.filter("votes", lambda vote: vote.verdict.isNotNull())
            ).alias("votes")
        )
        .count()
    )
    verdict_diff = F.col("b.verdict") - F.col("a.verdict")
    request_count = F.col("count")
    return (
        pattern_counts.select(
            "count", "votes", F.posexplode("votes").alias("position", "a")
        )
        .withColumn(
            "b", F.explode(F.slice("votes", F.col("position") + 2, F.size("votes")))
        )
        .groupBy(
            F.col("a.model_version").alias("version_a"),
            F.col("b.model_version").alias("version_b"),
        )
        .agg(
            F.sum(request_count).alias("shared_requests"),
            F.sum(F.when(verdict_diff > 0, request_count).otherwise(0)).alias("raised"),
            F.sum(F.when(verdict_diff < 0, request_count).otherwise(0)).alias(
                "cleared"
            ),
            (
                F.sum(F.when(verdict_diff == 0, request_count).otherwise(0))
                / F.sum(request_count)
            ).alias("agreement"),
        )
    )


def majority_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a majority vote on requests judged more than once by the same version, and report whether it is unanimous.

    Only parseable verdicts are counted, and ties resolve to 0 (not an outlier).
    """
    votes = F.col("votes")
    positive_votes = F.col("positive_votes")
    return (
        _calls(
            successful_calls(_load_judge_replies(spark, data_dir)),
            "request_id",
            "model_version",
        )
        .withColumn("verdict", verdict("response"))
        .groupBy("request_id", "model_version")
        .agg(
            F.count("verdict").alias("votes"), F.sum("verdict").alias("positive_votes")
        )
        .where(votes > 1)
        .withColumns(
            {
                "is_outlier": (2 * positive_votes > votes).cast("int"),
                "unanimous": positive_votes.isin(F.lit(0), votes),
            }
        )
    )


def _load_judge_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "judge_replies")


def _calls(call_log: DataFrame, *columns: str) -> DataFrame:
    """Select call_id, response and the given columns, deduplicating before the expensive parsing step."""
    return call_log.select("call_id", "response", *columns).distinct()

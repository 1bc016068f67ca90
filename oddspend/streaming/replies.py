"""Streaming jobs on the judge's replies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.replies import verdict
from oddspend.functions.times import MICROS_PER_SECOND, utc_day, elapsed_seconds
from oddspend.models.judges import (
    CURRENT_VERSION,
    successful_calls,
    latest_vendor_replies,
)
from oddspend.operators.incremental import KeyFilter
from oddspend.operators.judging import with_verdicts
from oddspend.operators.shards import salted_join
from oddspend.sources.partitions import Partitioned
from oddspend.sources.scratch import checkpoint
from oddspend.streaming.runner import Stream, filter_new_rows


def stream_latest_verdicts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = CURRENT_VERSION,
) -> DataFrame:
    """Parse the judge's replies as they arrive, and upsert the latest verdict for each vendor.

    The verdict comes from the vendor's latest successful call, so a late-arriving older call never overwrites it.
    """
    job = Stream(spark, output)
    verdicts = Partitioned.by_hash(job.table("verdicts"), "vendor")

    def process_batch(batch_df: DataFrame) -> None:
        verdicts.upsert(
            checkpoint(with_verdicts(batch_df).drop("response")), ["vendor"]
        )

    job.run(
        latest_vendor_replies(job.source(data_dir, "judge_replies"), version),
        process_batch,
        verdicts.table,
    )
    return verdicts.read().select(
        "vendor", "call_id", "called_at", "is_outlier", "reason", "outlier_item"
    )


def stream_judge_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count calls, failures, and replies with and without a verdict, per judge version and UTC day.

    Calls are deduplicated into a narrow log table, from which the days affected by each batch are re-aggregated.
    This counts each call exactly once, however late it is redelivered.
    """
    job = Stream(spark, output)
    call_log = Partitioned.by_day(job.table("calls"), "called_at")
    daily_counts = Partitioned(
        job.table("daily_counts"), "call_year", F.year("call_day")
    )
    calls = job.source(data_dir, "judge_replies").select(
        "call_id",
        "called_at",
        "model_version",
        F.isnotnull("error").alias("has_failed"),
        F.when(F.isnull("error"), verdict("response")).alias("verdict"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = checkpoint(batch_df.distinct())
        call_log.append(filter_new_rows(batch_df, call_log, "call_id"))
        counts = _count_daily_calls(call_log.read(call_log.partitions_of(batch_df)))
        daily_counts.upsert(checkpoint(counts), ["call_day", "model_version"])

    job.run(calls, process_batch, daily_counts.table)
    return daily_counts.read()


def stream_overdue_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deadline_seconds: int = 900,
) -> DataFrame:
    """Join judge requests to their replies, and flag requests that were not answered by the deadline.

    Each request has one row, which either holds its first successful call within the deadline or is marked `overdue`.
    Either side can arrive first and arbitrarily late, which rules out a watermarked join. Instead, both are appended
    to an event log, and the requests affected by each batch are recomputed from the surrounding date partitions.
    """
    job = Stream(spark, output)
    event_log = Partitioned.by_day(job.table("events"), "at")
    states = Partitioned.by_day(job.table("request_states"), "submitted_at")
    submissions = job.source(data_dir, "judge_requests")
    submissions = submissions.select(
        "request_id", F.col("submitted_at").alias("at"), "vendor"
    )
    calls = successful_calls(job.source(data_dir, "judge_replies"), CURRENT_VERSION)
    calls = calls.select("request_id", F.col("called_at").alias("at"), "call_id")

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = checkpoint(batch_df.distinct())
        event_log.append(batch_df)
        window_days = timedelta(seconds=deadline_seconds).days + 1
        request_days = _expand_dates(event_log.partitions_of(batch_df), -window_days, 0)
        window_events = event_log.read(_expand_dates(request_days, 0, window_days))
        events = checkpoint(
            KeyFilter(batch_df, ["request_id"])
            .possible_matches(window_events)
            .distinct()
        )
        requests = events.where(F.isnull("call_id") & utc_day("at").isin(request_days))
        updated_states = _compute_request_states(
            requests, events.where(F.isnotnull("call_id")), deadline_seconds
        )
        states.upsert(checkpoint(updated_states), ["request_id"])

    job.run(
        submissions.unionByName(calls, allowMissingColumns=True),
        process_batch,
        states.table,
    )
    return states.read().drop("submitted_at")


def _expand_dates(days: list[date], start_offset: int, end_offset: int) -> list[date]:
    return sorted(
        {
            day + timedelta(offset)
            for day in days
            for offset in range(start_offset, end_offset + 1)
        }
    )


def _count_daily_calls(calls: DataFrame) -> DataFrame:
    counts = calls.groupBy(utc_day("called_at").alias("call_day"), "model_version").agg(
        F.count("*").alias("calls"),
        F.count_if("has_failed").alias("failed"),
        F.count_if(F.col("verdict") == 1).alias("positive"),
        F.count_if(F.col("verdict") == 0).alias("negative"),
        F.count_if(~F.col("has_failed") & F.isnull("verdict")).alias("no_verdict"),
    )
    return counts.withColumn("failure_rate", F.col("failed") / F.col("calls"))


def _compute_request_states(
    requests: DataFrame, replies: DataFrame, deadline_seconds: int
) -> DataFrame:
    requests = requests.select(
        "request_id", "vendor", F.col("at").alias("submitted_at")
    )
    wait_micros = F.unix_micros("at") - F.unix_micros("submitted_at")
    first_on_time_replies = (
        salted_join(replies.drop("vendor"), requests.drop("vendor"), ["request_id"])
        .where(wait_micros.between(0, deadline_seconds * MICROS_PER_SECOND))
        .groupBy("request_id")
        .agg(F.min(F.struct("at", "call_id")).alias("answer"))
    )
    return requests.join(first_on_time_replies, "request_id", "left").select(
        "request_id",
        "vendor",
        "submitted_at",
        F.isnull("answer").alias("overdue"),
        "answer.call_id",
        elapsed_seconds("submitted_at", "answer.at").alias("wait_seconds"),
    )

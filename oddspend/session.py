"""Spark session setup and library configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.oddspend.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.oddspend.maxBroadcastBytes"
MAX_STREAM_BATCH_BYTES = "spark.oddspend.maxStreamBatchBytes"
REVIEW_TURN_BYTES = "spark.oddspend.reviewTurnBytes"

_DEFAULT_LIMITS = {
    MAX_GROUP_ROWS: 65_536,  # 32 MB of 64-dimensional vectors
    MAX_BROADCAST_BYTES: 16 << 20,
    MAX_STREAM_BATCH_BYTES: 64 << 30,
    REVIEW_TURN_BYTES: 1 << 30,
}

# These settings are optional: job results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike Spark's default, this type has Parquet column statistics, which let streams skip older files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("oddspend").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return a size limit from the session config, falling back to its default."""
    limit = int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))
    if limit < 1:
        raise ValueError(f"{config_key} must be positive, not {limit}")
    return limit


def can_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether the given size is within the broadcast limit."""
    return size_in_bytes <= get_size_limit(spark, MAX_BROADCAST_BYTES)


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a built-in Spark setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)

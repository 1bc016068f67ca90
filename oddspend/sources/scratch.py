"""Intermediate results, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import re
from contextlib import AbstractContextManager
from urllib.parse import urlparse
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from oddspend.session import temporary_setting

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured when running on a cluster.

    In local mode it defaults to a path in Spark's working directory, which Spark removes on shutdown.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir() or ""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or active_dir
    ).rstrip("/")
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = f"{SparkFiles.getRootDirectory()}/checkpoints"
    if not active_dir or urlparse(checkpoint_dir).path not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, used as a job's default output location."""
    return f"{get_checkpoint_dir(spark)}/oddspend/{label}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` so that a plan can read it several times without recomputing it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each write deletes its shuffle files as soon as it finishes."""
    return temporary_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet so that readers of a wide DataFrame benefit from column pruning.

    The upstream shuffle files are no longer needed, so they are deleted immediately to free disk space.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

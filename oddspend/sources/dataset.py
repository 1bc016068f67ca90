"""Loaders for the input tables in a data directory, each a Parquet file or directory named NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.prompts import JudgeSettings
from oddspend.session import (
    MAX_BROADCAST_BYTES,
    MAX_STREAM_BATCH_BYTES,
    can_broadcast,
    get_size_limit,
)
from oddspend.sources.schemas import SCHEMAS, VECTOR_COLUMN
from oddspend.sources.tables import FolderTable, Table, open_table
from oddspend.sources.widths import require_width

# By default, Spark ignores late-arriving files that are more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return FolderTable(spark, _path(data_dir, name)).read(SCHEMAS[name])


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema. A backlog is split into micro-batches."""
    options = {
        "maxBytesPerTrigger": get_size_limit(spark, MAX_STREAM_BATCH_BYTES),
        "maxFileAge": _MAX_FILE_AGE,
    }
    return FolderTable(spark, _path(data_dir, name)).stream(SCHEMAS[name], **options)


def load_embedded(spark: SparkSession, data_dir: str, dimensions: int) -> DataFrame:
    """Read embedded_orders and validate its vector width against `dimensions`."""
    return require_width(
        load(spark, data_dir, "embedded_orders"), VECTOR_COLUMN, dimensions
    )


def open_input_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    source: str | None = None,
    format: str | None = None,
) -> Table:
    """Open an input table without enforcing a schema. If `source` is set, open it in the given `format` instead."""
    return (
        open_table(spark, source, format)
        if source
        else open_table(spark, _path(data_dir, name))
    )


def load_judge_settings(
    spark: SparkSession, data_dir: str, version: str
) -> JudgeSettings | None:
    """Return a judge version's settings, or None if unknown. These config values become literals in query plans."""
    row = (
        load(spark, data_dir, "judge_models")
        .where(F.col("model_version") == version)
        .first()
    )
    return row and JudgeSettings(**row.asDict())


def load_prompt_templates(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return prompt templates by version. All are sent to every task, so they must fit the broadcast limit."""
    templates = load(spark, data_dir, "judge_models").select(
        "model_version", "prompt_template"
    )
    (total_bytes,) = templates.agg(
        F.sum(F.octet_length(F.concat(*templates.columns)))
    ).first()
    if not can_broadcast(spark, total_bytes or 0):
        raise ValueError(
            f"The templates in judge_models take {total_bytes} bytes; raise {MAX_BROADCAST_BYTES}"
        )
    return dict(templates.collect())


def _path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"

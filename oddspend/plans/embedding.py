"""Jobs that generate embeddings for purchase lines.

A line's input text is its vendor name and description joined by an underscore, or null if either is null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.text import embedding_text
from oddspend.functions.times import utc_month
from oddspend.functions.vectors import DIMENSIONS, TOLERANCE, distance, is_valid_vector
from oddspend.models.embedders import Embedder, HashingEmbedder, LoggedEmbedder
from oddspend.operators.embedding import fill_missing_vectors
from oddspend.operators.ordering import get_earliest_by_key
from oddspend.operators.shards import Shards
from oddspend.plans.stages import embed_table, prepare_embedding_table
from oddspend.sources.dataset import open_input_table, load
from oddspend.sources.schemas import CALL_ORDER, TEXT_COLUMN, VECTOR_COLUMN
from oddspend.sources.tables import open_output_table
from oddspend.sources.widths import require_width


def embed_orders(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
    dimensions: int = DIMENSIONS,
    source_format: str | None = None,
    target_format: str | None = None,
) -> DataFrame:
    """Write every purchase line with its input text and embedding, ready for scoring.

    The embedding is the latest valid vector for the text in embedding_replies, or null. Each input row
    produces exactly one output row, with all columns preserved.
    """
    orders = open_input_table(spark, data_dir, "purchase_orders", source, source_format)
    reply_log = require_width(
        load(spark, data_dir, "embedding_replies"), "embedding", dimensions
    )
    return embed_table(
        orders,
        open_output_table(spark, target, "embedded", target_format),
        LoggedEmbedder(reply_log, dimensions),
    )


def embed_orders_offline(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Write every purchase line with an embedding from a local embedder (default: `HashingEmbedder`).

    The target table preserves all input columns; the returned DataFrame has only line_id, text and vector.
    """
    orders = open_input_table(spark, data_dir, "purchase_orders", source)
    embedded_df = embed_table(
        orders,
        open_output_table(spark, target, "embedded"),
        embedder or HashingEmbedder(),
    )
    return embedded_df.select("line_id", TEXT_COLUMN, VECTOR_COLUMN)


def create_embedding_inputs(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Create the table of texts to embed, with an empty vector column for `resume_embedding` to backfill.

    The setup runs twice, as it would on a scheduler retry. It is idempotent: the second run is a no-op
    because the table and column already exist.
    """
    orders = open_input_table(spark, data_dir, "purchase_orders", source)
    text_table = open_output_table(spark, target, "texts")
    prepare_embedding_table(orders, text_table)
    return prepare_embedding_table(orders, text_table).select(
        "line_id", "vendor_name", "psg_description", TEXT_COLUMN, VECTOR_COLUMN
    )


def resume_embedding(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Resume an embedding run by backfilling only missing or invalid vectors.

    Each line's `state` is 'kept', 'filled', 'missing' (no embedding returned) or 'no_text', stored in the table as
    `embedding_state`. The source can also be the target: it is not replaced until the new table is fully written.
    """
    lines = open_input_table(spark, data_dir, "embedded_orders", source).read()
    backfilled_df = fill_missing_vectors(
        lines, embedder or LoggedEmbedder(load(spark, data_dir, "embedding_replies"))
    )
    saved_df = open_output_table(spark, target, "embedded").replace(backfilled_df)
    return saved_df.select(
        "line_id", F.col("embedding_state").alias("state"), VECTOR_COLUMN
    )


def pending_embedding_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct texts that still need an embedding, so model costs are per text rather than per line.

    Each row includes the number of pending lines, the number of attempts so far, and the last call's error.
    """
    text_counts = (
        load(spark, data_dir, "purchase_orders")
        .dropna(subset=["vendor_name", "psg_description"])
        .groupBy(embedding_text().alias("input_text"))
        .agg(F.count_distinct("line_id").alias("line_count"))
    )
    call_stats = (
        load(spark, data_dir, "embedding_replies")
        .withColumn("usable", is_valid_vector("embedding"))
        .groupBy("input_text")
        .agg(
            F.count("*").alias("attempts"),
            F.max("usable").alias("answered"),
            F.max_by("error", F.struct(*CALL_ORDER)).alias("last_error"),
        )
    )
    return (
        text_counts.join(call_stats, "input_text", "left")
        .where(~F.col("answered").eqNullSafe(True))
        .select(
            "input_text",
            "line_count",
            F.zeroifnull("attempts").alias("attempts"),
            "last_error",
        )
    )


def embedding_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure embedding drift over time, since saved vendor models depend on stable embeddings.

    Each valid embedding is compared with the earliest one for the same text. Per UTC month, return the number of
    `repeat_calls`, how many of them `changed` the vector, and the mean and maximum distance from that baseline.
    """
    calls = load(spark, data_dir, "embedding_replies").drop("error")
    valid_replies = calls.where(is_valid_vector("embedding"))
    baselines = get_earliest_by_key(valid_replies, ["input_text"], CALL_ORDER).select(
        "input_text",
        F.col("call_id").alias("first_call"),
        F.col("embedding").alias("first_answer"),
    )
    shift = F.col("shift")
    return (
        Shards(calls, ["input_text"])
        .join(valid_replies, baselines.hint("merge"))
        .where(F.col("call_id") != F.col("first_call"))
        .select(
            utc_month("called_at").alias("call_month"),
            distance("embedding", "first_answer").alias("shift"),
        )
        .groupBy("call_month")
        .agg(
            F.count("*").alias("repeat_calls"),
            F.count_if(shift > TOLERANCE).alias("changed"),
            F.avg(shift).alias("mean_shift"),
            F.max(shift).alias("max_shift"),
        )
    )

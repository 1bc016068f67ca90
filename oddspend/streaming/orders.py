"""Streaming jobs on purchase lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.vectors import DIMENSIONS, aggregate_elementwise, snap_to_zero
from oddspend.models.embedders import Embedder, LoggedEmbedder
from oddspend.operators.detector import Detector
from oddspend.operators.embedding import embed
from oddspend.operators.group_models import fit_alert_models, score_new_lines
from oddspend.operators.incremental import KeyFilter
from oddspend.operators.ordering import get_earliest_by_key
from oddspend.operators.shards import Shards
from oddspend.sources.dataset import load, load_embedded
from oddspend.sources.partitions import Partitioned
from oddspend.sources.schemas import ERROR, TEXT_COLUMN, VECTOR_COLUMN
from oddspend.sources.scratch import checkpoint
from oddspend.streaming.runner import Stream, filter_new_rows


def stream_embed_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Embed purchase lines as they arrive, and append each to the embedded table exactly once.

    Redelivered lines are deduplicated before they reach the embedder. Lines without an embedding are retained.
    """
    job = Stream(spark, output)
    embedded = Partitioned.by_day(job.table("embedded"), "loaded_at")
    embedder = embedder or LoggedEmbedder(load(spark, data_dir, "embedding_replies"))

    def process_batch(batch_df: DataFrame) -> None:
        embedded.append(embed(filter_new_rows(batch_df, embedded, "line_id"), embedder))

    job.run(job.source(data_dir, "purchase_orders"), process_batch, embedded.table)
    return embedded.read().select("line_id", "loaded_at", TEXT_COLUMN, VECTOR_COLUMN)


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Emit one alert for each incoming line whose reconstruction error exceeds its vendor's threshold.

    The models are fitted on embedded_orders and saved before the stream starts, and are never refitted.
    Lines without an embedding or a model produce no alert.
    """
    job = Stream(spark, output)
    columns = ["line_id", "vendor_name", "psg_description", "loaded_at"]
    alerts = Partitioned.by_day(job.table("alerts"), "loaded_at")
    embedder = embedder or LoggedEmbedder(load(spark, data_dir, "embedding_replies"))
    detector = Detector(dimensions=embedder.dimensions)
    models = job.table("models").read_or_create(
        lambda: fit_alert_models(
            load_embedded(spark, data_dir, detector.dimensions), detector
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        scored = score_new_lines(
            filter_new_rows(batch_df, alerts, "line_id"), models, embedder
        )
        alerts.append(scored.where("is_anomaly").select(*columns, ERROR, "threshold"))

    job.run(
        job.source(data_dir, "purchase_orders").select(*columns),
        process_batch,
        alerts.table,
    )
    return alerts.read().drop("loaded_at")


def stream_vendor_scalers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Incrementally update each vendor's embedding means and standard deviations, without rereading earlier lines.

    The running moments are held in Spark's aggregation state, one row per vendor. Only changed rows are upserted.
    """
    job = Stream(spark, output)
    scalers = Partitioned.by_hash(job.table("scalers"), "vendor_name")

    def aggregate_vectors(agg_name: str) -> Column:
        return F.transform(
            aggregate_elementwise(agg_name, VECTOR_COLUMN, dimensions),
            lambda value: snap_to_zero(value),
        )

    moments = (
        job.source(data_dir, "embedded_orders")
        .where(Detector(dimensions=dimensions).can_fit())
        .groupBy("vendor_name")
        .agg(
            F.count("*").alias("line_count"),
            aggregate_vectors("avg").alias("means"),
            aggregate_vectors("stddev_pop").alias("deviations"),
        )
    )
    job.run(
        moments,
        lambda batch_df: scalers.upsert(checkpoint(batch_df), ["vendor_name"]),
        scalers.table,
    )
    return scalers.read()


def stream_new_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect products missing from a vendor's history in embedded_orders, so its product list can be judged again.

    Each result has the product's earliest line, even if it arrives out of order, and a flag for new vendors.
    """
    job = Stream(spark, output)
    product_keys = ["vendor_name", "psg_description"]
    order_by = ["first_loaded_at", "first_line_id"]
    new_products = Partitioned.by_hash(job.table("new_products"), "vendor_name")
    known_products = job.table("known_products").read_or_create(
        lambda: load(spark, data_dir, "embedded_orders")
        .select(*product_keys)
        .distinct()
    )
    lines = job.source(data_dir, "purchase_orders").dropna(subset=product_keys)
    lines = lines.select(
        *product_keys,
        F.col("line_id").alias("first_line_id"),
        F.col("loaded_at").alias("first_loaded_at")
    )

    def process_batch(batch_df: DataFrame) -> None:
        products = checkpoint(get_earliest_by_key(batch_df, product_keys, order_by))
        history = KeyFilter(products, ["vendor_name"]).possible_matches(known_products)
        known_vendors = history.select(
            "vendor_name", F.lit(False).alias("new_vendor")
        ).distinct()
        updates = Shards(products, ["vendor_name"]).join(
            products.join(history, product_keys, "left_anti"), known_vendors, "left"
        )
        updates = checkpoint(updates.fillna({"new_vendor": True}))
        affected_partitions = new_products.partitions_of(updates)
        if new_products.table.exists():
            updates = get_earliest_by_key(
                updates.unionByName(new_products.read(affected_partitions)),
                product_keys,
                order_by,
            )
        new_products.replace(affected_partitions, updates)

    job.run(lines, process_batch, new_products.table)
    return new_products.read()

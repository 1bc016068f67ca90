"""End-to-end pipelines from raw purchase order lines to verdicts, using log-replay, offline or hosted models.

`output` is the directory or catalog schema for the run's tables: embedded, scored, replies and verdicts. If the
previous run there was interrupted, a job resumes it and skips completed stages, unless given a new `run_id`.
"""

from pyspark.sql import DataFrame, SparkSession

from oddspend.models.embedders import (
    Embedder,
    HashingEmbedder,
    LoggedEmbedder,
    ModelEmbedder,
)
from oddspend.models.hosted import Endpoint
from oddspend.models.judges import (
    CURRENT_VERSION,
    ChatJudge,
    Judge,
    LoggedJudge,
    SoleSupplierJudge,
)
from oddspend.models.remembering import CachingEmbedder, CachingJudge
from oddspend.operators.batching import MAX_LIST_LENGTH
from oddspend.operators.detector import BY_VENDOR, Detector
from oddspend.plans.stages import RunTables, run_stages
from oddspend.sources.dataset import open_input_table, load_judge_settings, load
from oddspend.sources.scratch import new_scratch_path
from oddspend.sources.tables import qualify_table_name, open_table

_VERDICT_COLUMNS = ["products", "is_outlier", "reason", "outlier_item"]


def detect_anomalies_end_to_end(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
    run_id: str | None = None,
    embedder: Embedder | None = None,
    judge: Judge | None = None,
) -> DataFrame:
    """Embed, score and judge purchase order lines, and save a verdict for each vendor with a flagged line.

    By default, both models replay responses from their call logs. Each vendor's row contains its total and flagged
    line counts, its full product list, and the verdict, which is null if there is no parseable reply.
    """
    embedder = embedder or LoggedEmbedder(load(spark, data_dir, "embedding_replies"))
    verdicts = run_stages(
        spark,
        open_input_table(spark, data_dir, "purchase_orders", source).name,
        RunTables.under(output or new_scratch_path(spark, "run")),
        embedder,
        judge or LoggedJudge(load(spark, data_dir, "judge_replies")),
        run_id,
        Detector(dimensions=embedder.dimensions),
    )
    return verdicts.select("vendor", "line_count", "flagged_lines", *_VERDICT_COLUMNS)


def detect_anomalies_in_batches(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
    run_id: str | None = None,
    embedder: Embedder | None = None,
    judge: Judge | None = None,
    max_list_length: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Run all stages for catalogues of any size, caching model responses to avoid paying for duplicate calls.

    Flagged vendors are judged in prompt-sized batches, and `combine_batch_verdicts` aggregates the verdicts per
    vendor. Calls are logged incrementally to embedding_calls and judge_calls alongside the run's tables. A restart
    or a later run with the same `output` only sends texts and batches that have no valid cached response. By
    default, the models replay responses from embedding_replies and judge_batch_replies.
    """
    output = output or new_scratch_path(spark, "run")
    embedder = embedder or LoggedEmbedder(load(spark, data_dir, "embedding_replies"))
    judge = judge or LoggedJudge(
        load(spark, data_dir, "judge_batch_replies"), match_on=["vendor", "batch_no"]
    )
    return run_stages(
        spark,
        open_input_table(spark, data_dir, "purchase_orders", source).name,
        RunTables.under(output),
        CachingEmbedder(
            embedder, open_table(spark, qualify_table_name(output, "embedding_calls"))
        ),
        CachingJudge(
            judge, open_table(spark, qualify_table_name(output, "judge_calls"))
        ),
        run_id,
        Detector(dimensions=embedder.dimensions),
        max_list_length,
    )


def detect_anomalies_offline(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
    run_id: str | None = None,
    max_list_length: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Run all stages without model calls, using token-hashing vectors and the sole-supplier rule.

    Catalogues are judged in batches, and the saved table has one verdict per flagged vendor.
    """
    orders_table = open_input_table(spark, data_dir, "purchase_orders", source)
    return run_stages(
        spark,
        orders_table.name,
        RunTables.under(output or new_scratch_path(spark, "run")),
        HashingEmbedder(),
        SoleSupplierJudge(orders_table.read()),
        run_id,
        max_list_length=max_list_length,
    )


def detect_anomalies_live_models(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
    run_id: str | None = None,
    embedding_model: str = "embedding",
    dimensions: int = BY_VENDOR.dimensions,
    version: str = CURRENT_VERSION,
    max_list_length: int = MAX_LIST_LENGTH,
    concurrency: int = 4,
    endpoint: Endpoint | None = None,
) -> DataFrame:
    """Run all stages in batches against hosted models, called from the executors.

    Delegates to `detect_anomalies_in_batches`, so each failed call is logged with its error and only failed calls
    are retried on a rerun. `endpoint` defaults to the one in the Spark session config.
    """
    endpoint = endpoint or Endpoint.from_session(spark)
    if not (settings := load_judge_settings(spark, data_dir, version)):
        raise ValueError(f"judge_models has no version {version!r}")
    embedder = ModelEmbedder(
        endpoint.embedding_model(embedding_model), dimensions, concurrency=concurrency
    )
    judge = ChatJudge(endpoint.chat_model(), settings, concurrency)
    return detect_anomalies_in_batches(
        spark, data_dir, source, output, run_id, embedder, judge, max_list_length
    )

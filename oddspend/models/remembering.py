"""Caching wrappers that avoid paying for repeated model calls. Every call is logged, and only cache misses are sent."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.functions.replies import verdict
from oddspend.functions.vectors import is_valid_vector
from oddspend.models.embedders import EMBEDDING_ERROR, Embedder, LoggedEmbedder
from oddspend.models.judges import Judge, judge_metadata_columns
from oddspend.operators.incremental import KeyFilter
from oddspend.operators.ordering import get_latest_by_key
from oddspend.operators.shards import salted_join
from oddspend.sources.schemas import TEXT_COLUMN, VECTOR_COLUMN
from oddspend.sources.scratch import checkpoint_to_parquet
from oddspend.sources.tables import Table


@dataclass
class CachingEmbedder:
    """Calls `embedder` only for distinct texts that have no valid embedding in `log` yet.

    The log uses the embedding_replies schema and also records failures. Results are saved in batches of about
    `calls_per_save` texts, so an interrupted run loses at most one batch.
    """

    embedder: Embedder
    log: Table
    calls_per_save: int = 5_000_000

    @property
    def dimensions(self) -> int:
        return self.embedder.dimensions

    def embed(self, lines: DataFrame) -> DataFrame:
        texts = lines.select(TEXT_COLUMN).dropna()
        pending_texts = texts.distinct()
        if self.log.exists():
            candidate_calls = KeyFilter(texts, [TEXT_COLUMN]).possible_matches(
                self.log.read().withColumnRenamed("input_text", TEXT_COLUMN)
            )
            cached_texts = (
                candidate_calls.where(is_valid_vector("embedding", self.dimensions))
                .select(TEXT_COLUMN)
                .distinct()
            )
            pending_texts = pending_texts.join(cached_texts, TEXT_COLUMN, "left_anti")
        _call_and_log_in_batches(
            pending_texts, TEXT_COLUMN, self._calls, self.log, self.calls_per_save
        )
        return LoggedEmbedder(self.log.read(), self.dimensions).embed(lines)

    def _calls(self, texts: DataFrame) -> DataFrame:
        embeddings = self.embedder.embed(texts)
        error = (
            F.col(EMBEDDING_ERROR)
            if EMBEDDING_ERROR in embeddings.columns
            else F.when(F.isnull(VECTOR_COLUMN), "no answer")
        )
        return embeddings.select(
            F.xxhash64(TEXT_COLUMN, F.current_timestamp()).alias("call_id"),
            F.current_timestamp().alias("called_at"),
            F.col(TEXT_COLUMN).alias("input_text"),
            F.col(VECTOR_COLUMN).alias("embedding"),
            error.alias("error"),
        )


@dataclass
class CachingJudge:
    """Calls `judge` only for distinct requests that have no response with a verdict in `log` yet.

    The cache key is a hash of the judge's name and version, the vendor, the batch number (if any) and the products.
    The log records every raw response and error, saved in batches of about `calls_per_save` requests.
    """

    judge: Judge
    log: Table
    calls_per_save: int = 100_000

    @property
    def name(self) -> str | None:
        return self.judge.name

    @property
    def version(self) -> str:
        return self.judge.version

    def answer(self, product_lists: DataFrame) -> DataFrame:
        key_columns = [
            column
            for column in ("vendor", "batch_no")
            if column in product_lists.columns
        ]
        requests = product_lists.withColumn("_request", self._request_hash(key_columns))
        pending_requests = requests.select(
            "_request", *key_columns, "products"
        ).distinct()
        has_verdict = F.isnull("error") & F.isnotnull(verdict("response"))
        if self.log.exists():
            pending_requests = pending_requests.join(
                self._replies().where(has_verdict), "_request", "left_anti"
            )

        def call_judge(batch: DataFrame) -> DataFrame:
            responses = self.judge.answer(batch).select(
                F.col("_request").alias("request"), *key_columns, "response", "error"
            )
            return responses.withColumns(
                {
                    **judge_metadata_columns(self.judge),
                    "called_at": F.current_timestamp(),
                }
            )

        _call_and_log_in_batches(
            pending_requests, "_request", call_judge, self.log, self.calls_per_save
        )
        best_responses = get_latest_by_key(
            self._replies(), ["_request"], [has_verdict, F.isnull("error"), "called_at"]
        )
        return salted_join(
            requests, best_responses.drop("called_at"), ["_request"], "left"
        ).drop("_request")

    def _request_hash(self, key_columns: list[str]) -> Column:
        return F.sha2(
            F.to_json(
                F.struct(
                    *judge_metadata_columns(self.judge).values(),
                    *key_columns,
                    "products",
                )
            ),
            256,
        )

    def _replies(self) -> DataFrame:
        return self.log.read().select(
            F.col("request").alias("_request"), "called_at", "response", "error"
        )


def _call_and_log_in_batches(
    requests: DataFrame,
    key_column: str,
    process_batch: Callable[[DataFrame], DataFrame],
    call_log: Table,
    calls_per_save: int,
) -> None:
    """Hash-partition requests into batches by key, and append each batch's results to the log before starting the next."""
    requests = checkpoint_to_parquet(requests, "questions")
    num_batches = -(-requests.count() // calls_per_save)
    if num_batches > 1:
        batched_requests = requests.withColumn(
            "_instalment", F.pmod(F.xxhash64(key_column), F.lit(num_batches))
        )
        # Sort by batch so that each scan can skip the files of the other batches.
        batched_requests = checkpoint_to_parquet(
            batched_requests.orderBy("_instalment", key_column), "questions"
        )
        for batch_index in range(num_batches):
            call_log.append(
                process_batch(
                    batched_requests.where(F.col("_instalment") == batch_index).drop(
                        "_instalment"
                    )
                )
            )
    elif num_batches or not call_log.exists():
        call_log.append(process_batch(requests))

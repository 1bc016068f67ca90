"""Judges evaluate a vendor's product list and return a JSON response that flags anomalous products."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.functions.prompts import JudgeSettings, build_chat_request, render_prompt
from oddspend.functions.replies import serialise_reply
from oddspend.models.calls import ModelLoader, call_model
from oddspend.operators.ordering import get_earliest_by_key, get_latest_by_key
from oddspend.operators.shards import salted_join
from oddspend.sources.schemas import CALL_ORDER

# Default judge version used by jobs.
CURRENT_VERSION = "1"


class Judge(Protocol):
    """Interface for evaluating product lists. The judge's name and version are saved with every response."""

    name: str | None
    version: str

    def answer(self, product_lists: DataFrame) -> DataFrame:
        """Return the materialised input rows with the raw `response` for their `products`, or an `error` on failure."""


@runtime_checkable
class CatalogueJudge(Judge, Protocol):
    """A judge that also accepts one row per product, so a vendor's catalogue need not fit in a single row."""

    def answer_catalogues(self, vendor_products: DataFrame) -> DataFrame:
        """From different rows of vendor and product (or null): vendor, product_count, response and error."""


def judge_metadata_columns(judge: Judge) -> dict[str, Column]:
    """Return the columns that identify which judge produced a row."""
    return {
        "model_name": F.lit(judge.name).cast("string"),
        "model_version": F.lit(judge.version),
    }


def successful_calls(call_log: DataFrame, version: str | None = None) -> DataFrame:
    """Return the successful calls in a judge_replies log, optionally filtered by model version."""
    calls = call_log.where(F.isnull("error")).drop("error")
    return calls if version is None else calls.where(F.col("model_version") == version)


def latest_vendor_replies(
    call_log: DataFrame, version: str = CURRENT_VERSION
) -> DataFrame:
    """Return the latest successful call per vendor for a judge version. Also supports streaming DataFrames."""
    calls = successful_calls(call_log, version).where(F.isnotnull("vendor"))
    return get_latest_by_key(
        calls.select("vendor", *CALL_ORDER, "response"), ["vendor"], CALL_ORDER
    )


def latest_success(calls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest successful call per key, falling back to the latest failure if none succeeded."""
    return get_latest_by_key(calls, keys, [F.isnull("error"), *CALL_ORDER])


def first_success(calls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest successful call per key, falling back to the earliest failure if none succeeded."""
    return get_earliest_by_key(calls, keys, [F.isnotnull("error"), *CALL_ORDER])


def latest_call(calls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest call per key, even if it failed."""
    return get_latest_by_key(calls, keys, CALL_ORDER)


@dataclass
class LoggedJudge:
    """Looks up responses in a call log with the judge_replies schema and adds the matched `call_id`.

    `match_on` holds the join keys (`vendor` by default), which must uniquely identify a product list. `choose`
    selects one call per key.
    """

    log: DataFrame
    version: str = CURRENT_VERSION
    name: str | None = "reply-log"
    match_on: Sequence[str] = ("vendor",)
    choose: Callable[[DataFrame, Sequence[str]], DataFrame] = latest_success

    def answer(self, product_lists: DataFrame) -> DataFrame:
        calls = self.log.where(F.col("model_version") == self.version)
        calls = calls.select(*self.match_on, *CALL_ORDER, "response", "error")
        responses = self.choose(calls, self.match_on).drop("called_at")
        if list(self.match_on) == ["vendor"]:
            joined = salted_join(product_lists, responses, self.match_on, "left")
        else:
            joined = product_lists.join(responses, list(self.match_on), "left")
        return joined.withColumns(
            {
                "response": F.when(F.isnull("error"), F.col("response")),
                "error": F.nvl2("call_id", "error", F.lit("no reply")),
            }
        )


@dataclass
class ChatJudge:
    """Sends one chat request per product list to a local or hosted model.

    At most `tasks` * `concurrency` calls run concurrently.
    """

    load_model: ModelLoader
    settings: JudgeSettings
    concurrency: int = 1
    tasks: int | None = None

    @property
    def name(self) -> str:
        return self.settings.model_name

    @property
    def version(self) -> str:
        return self.settings.model_version

    def answer(self, product_lists: DataFrame) -> DataFrame:
        body = build_chat_request(
            self.settings, render_prompt(self.settings.prompt_template)
        )
        return (
            product_lists.repartition(
                self.tasks or product_lists.sparkSession.sparkContext.defaultParallelism
            )
            .withColumn(
                "_outcome",
                call_model(
                    body, self.load_model, "string", concurrency=self.concurrency
                ),
            )
            .select(
                *product_lists.columns,
                F.col("_outcome.result").alias("response"),
                "_outcome.error"
            )
        )


@dataclass
class SoleSupplierJudge:
    """A rule-based judge that flags products no other vendor supplies in `purchases`. Empty lists get an `error`."""

    purchases: DataFrame
    name: str = "sole-supplier"
    version: str = "1"

    def answer(self, product_lists: DataFrame) -> DataFrame:
        # Explode and join per product, because a vendor may have far more exclusive products than fit in one list.
        keyed_lists = product_lists.withColumn(
            "_list", F.md5(F.to_json(F.struct("vendor", "products")))
        )
        flagged_products = (
            keyed_lists.select(
                "_list", "vendor", F.explode("products").alias("product")
            )
            .join(self._exclusive(), ["vendor", "product"], "left_semi")
            .groupBy("_list")
            .agg(F.sort_array(F.collect_set("product")).alias("_named"))
        )
        return keyed_lists.join(flagged_products, "_list", "left").select(
            *product_lists.columns, *self._reply(F.array_size("products"))
        )

    def answer_catalogues(self, vendor_products: DataFrame) -> DataFrame:
        joined = vendor_products.join(
            self._exclusive().withColumn("_own", F.col("product")),
            ["vendor", "product"],
            "left",
        )
        return (
            joined.groupBy("vendor")
            .agg(
                F.count("product").alias("product_count"),
                F.sort_array(F.collect_list("_own")).alias("_named"),
            )
            .select("vendor", "product_count", *self._reply(F.col("product_count")))
        )

    def _exclusive(self) -> DataFrame:
        return (
            self.purchases.dropna(subset=["vendor_name", "psg_description"])
            .groupBy(F.col("psg_description").alias("product"))
            .agg(
                F.min("vendor_name").alias("vendor"),
                F.max("vendor_name").alias("last_vendor"),
            )
            .where(F.col("vendor") == F.col("last_vendor"))
        )

    @staticmethod
    def _reply(product_count: Column) -> tuple[Column, Column]:
        flagged_products = F.coalesce("_named", F.array())
        is_flagged = F.size(flagged_products) > 0
        reason = F.when(is_flagged, "No other vendor supplies these.").otherwise(
            "Others supply all of these too."
        )
        return (
            F.when(
                product_count > 0, serialise_reply(flagged_products, is_flagged, reason)
            ).alias("response"),
            F.when(product_count > 0, None)
            .otherwise("no products to judge")
            .alias("error"),
        )

"""Jobs that prepare requests for the judge. A vendor's product list holds its sorted, distinct descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.product_lists import list_source, parse_product_list
from oddspend.functions.prompts import JudgeSettings, build_chat_request, render_prompt
from oddspend.functions.vectors import DIMENSIONS
from oddspend.models.judges import CURRENT_VERSION
from oddspend.operators.batching import MAX_LIST_LENGTH, pack_products
from oddspend.operators.detector import Detector
from oddspend.operators.judging import flagged_vendor_lists, vendor_lists
from oddspend.operators.scoring import score
from oddspend.sources.dataset import (
    load_judge_settings,
    load,
    load_embedded,
    load_prompt_templates,
)
from oddspend.sources.tables import open_output_table


def judge_candidates(
    spark: SparkSession, data_dir: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Build the judge's input: every flagged vendor with all its products, including unflagged ones."""
    lines = load_embedded(spark, data_dir, dimensions)
    product_lists = flagged_vendor_lists(
        score(lines, Detector(dimensions=dimensions), ["psg_description"])
    )
    return product_lists.select(
        "vendor", "products", F.size("products").cast("bigint").alias("product_count")
    )


def judge_trial_batch(
    spark: SparkSession, data_dir: str, size: int = 100, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Build a deterministic trial batch for the judge from the first `size` flagged vendors, ordered by name.

    Vendors are selected first so that product lists are built only for that subset.
    """
    lines = load_embedded(spark, data_dir, dimensions)
    flagged = (
        score(lines, Detector(dimensions=dimensions), [])
        .where("is_anomaly")
        .select("vendor_name")
        .distinct()
    )
    trial_vendors = [
        row.vendor_name for row in flagged.orderBy("vendor_name").take(size)
    ]
    position = F.array_position(
        F.lit(trial_vendors).cast("array<string>"), F.col("vendor")
    ).cast("int")
    product_lists = vendor_lists(lines.where(F.col("vendor_name").isin(trial_vendors)))
    return product_lists.select("vendor", position.alias("batch_position"), "products")


def parse_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each submitted product list from an array or text, and mark those that fail to parse.

    The `source` is 'array', 'text', 'missing' or 'unreadable'. Order and duplicates are preserved; nulls are dropped.
    """
    return (
        load(spark, data_dir, "judge_requests")
        .select(
            "request_id",
            "vendor",
            list_source().alias("source"),
            parse_product_list().alias("products"),
        )
        .withColumn("product_count", F.array_size("products"))
    )


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each version's template for each parseable list, to review prompts and their lengths before sending."""
    prompts = [
        F.struct(F.lit(version), render_prompt(template))
        for version, template in load_prompt_templates(spark, data_dir).items()
    ]
    prompts_by_version = F.array(*prompts).cast(
        "array<struct<model_version string, prompt string>>"
    )
    rendered = _load_readable_lists(spark, data_dir).select(
        "request_id", F.inline(prompts_by_version)
    )
    return rendered.withColumn("prompt_length", F.length("prompt"))


def build_chat_requests(
    spark: SparkSession,
    data_dir: str,
    version: str = CURRENT_VERSION,
    target: str | None = None,
) -> DataFrame:
    """Build and save a JSON chat request body for each parseable list, formatted for a batch endpoint.

    Each body has the model, one user message, the response schema and the token limit. Unknown versions yield no rows.
    """
    loaded_settings = load_judge_settings(spark, data_dir, version)
    settings = loaded_settings or JudgeSettings(version, model_name="")
    requests = (
        _load_readable_lists(spark, data_dir)
        .where(F.lit(loaded_settings is not None))
        .select(
            "request_id",
            F.lit(settings.model_name).alias("model_name"),
            F.lit(settings.max_tokens).alias("max_tokens"),
            render_prompt(settings.prompt_template).alias("content"),
        )
        .withColumn("body", build_chat_request(settings, F.col("content")))
    )
    return open_output_table(spark, target, "chat-requests").replace(requests)


def split_long_product_lists(
    spark: SparkSession, data_dir: str, max_list_length: int = MAX_LIST_LENGTH
) -> DataFrame:
    """Split each vendor's products into prompt-sized batches so that large vendors can be judged in full.

    Batches are filled in order and numbered from 1. A product over the limit gets its own batch and is not truncated.
    """
    return pack_products(load(spark, data_dir, "purchase_orders"), max_list_length)


def _load_readable_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = load(spark, data_dir, "judge_requests").where(
        list_source().isin("array", "text")
    )
    return requests.select("request_id", parse_product_list().alias("products"))

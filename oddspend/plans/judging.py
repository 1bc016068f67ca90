"""Jobs that send product lists to a judge and save its replies and verdicts.

Raw replies are always saved before parsing, to avoid duplicate model calls.
If no judge is provided, responses are replayed from the judge_replies log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.product_lists import parse_product_list
from oddspend.functions.prompts import DEFAULT_TEMPLATE, render_prompt
from oddspend.functions.replies import response_or_error, verdict
from oddspend.models.judges import (
    CURRENT_VERSION,
    CatalogueJudge,
    Judge,
    LoggedJudge,
    SoleSupplierJudge,
    first_success,
    latest_call,
    judge_metadata_columns,
    successful_calls,
)
from oddspend.operators.batching import MAX_LIST_LENGTH, pack_products
from oddspend.operators.judging import (
    call_judge,
    combine_batch_verdicts,
    upsert_verdicts,
    vendor_lists,
    with_verdicts,
)
from oddspend.operators.ordering import get_latest_by_key
from oddspend.operators.scoring import score
from oddspend.plans.stages import answer_open_requests, judge_table, parse_table
from oddspend.sources.dataset import open_input_table, load_judge_settings, load
from oddspend.sources.schemas import CALL_ORDER, SCHEMAS, require_columns
from oddspend.sources.scratch import checkpoint
from oddspend.sources.tables import open_output_table


def judge_product_lists(
    spark: SparkSession,
    data_dir: str,
    version: str = CURRENT_VERSION,
    replies: str | None = None,
    judge: Judge | None = None,
) -> DataFrame:
    """Send each request's product list to the judge, and return the response and prediction.

    Prompts and raw replies are saved. A missing, failed or unparseable response is reported in its row as
    'Error: ...' with a null prediction, and never fails the job.
    """
    requests = open_input_table(spark, data_dir, "judge_requests").read()
    require_columns(requests, SCHEMAS["judge_requests"], "the judge")
    settings = load_judge_settings(spark, data_dir, version)
    model_name, template = (
        (settings.model_name, settings.prompt_template)
        if settings
        else (None, DEFAULT_TEMPLATE)
    )
    call_log = load(spark, data_dir, "judge_replies")
    judge = judge or LoggedJudge(
        call_log, version, model_name, match_on=["request_id"], choose=latest_call
    )

    responses = call_judge(_select_request_lists(requests), judge).withColumn(
        "prompt", render_prompt(template)
    )
    return (
        open_output_table(spark, replies, "replies")
        .replace(responses)
        .withColumns(
            {"response": response_or_error(), "model_prediction": verdict("response")}
        )
        .select("request_id", "vendor", "model_name", "response", "model_prediction")
    )


def judge_flagged_vendors(
    spark: SparkSession,
    data_dir: str,
    scored: str | None = None,
    replies: str | None = None,
    verdicts: str | None = None,
    version: str = CURRENT_VERSION,
    judge: Judge | None = None,
) -> DataFrame:
    """Send each flagged vendor's full product list to the judge, and save the verdicts.

    Flags are read from the `scored` table; if it is omitted, embedded_orders is scored and saved first.
    `output_vendor` is null if the judge did not respond, and the verdict is null unless the response is parseable.
    """
    scored_table = open_output_table(spark, scored, "scored")
    replies_table = open_output_table(spark, replies, "replies")
    if scored is None:
        scored_table.replace(
            score(
                load(spark, data_dir, "embedded_orders"),
                keep=["line_id", "psg_description"],
            )
        )
    judge_table(
        scored_table,
        replies_table,
        judge or LoggedJudge(load(spark, data_dir, "judge_replies"), version),
    )
    saved_verdicts = parse_table(
        replies_table, open_output_table(spark, verdicts, "verdicts")
    )
    return saved_verdicts.select(
        "vendor", "products", "output_vendor", "is_outlier", "reason", "outlier_item"
    )


def judge_vendors_offline(
    spark: SparkSession,
    data_dir: str,
    replies: str | None = None,
    judge: Judge | None = None,
) -> DataFrame:
    """Run a local judge on every vendor. The default rule flags products that no other vendor supplies.

    If the judge `failed`, as the rule does on an empty list, the response holds the error and the verdict is null.
    Full product lists are built only for judges that need them; the rule collects only the products it flags.
    """
    orders = load(spark, data_dir, "purchase_orders")
    judge = judge or SoleSupplierJudge(orders)
    if isinstance(judge, CatalogueJudge):
        vendor_products = orders.selectExpr(
            "vendor_name AS vendor", "psg_description AS product"
        ).dropna(subset="vendor")
        responses = judge.answer_catalogues(vendor_products.distinct()).withColumns(
            judge_metadata_columns(judge)
        )
    else:
        responses = call_judge(
            checkpoint(vendor_lists(orders).select("vendor", "products")), judge
        )
        responses = responses.withColumn(
            "product_count", F.size("products").cast("bigint")
        )
    return with_verdicts(
        open_output_table(spark, replies, "replies").replace(responses)
    ).select(
        "vendor",
        "product_count",
        F.isnotnull("error").alias("failed"),
        "is_outlier",
        "outlier_item",
        response_or_error().alias("response"),
    )


def judge_vendors_in_batches(
    spark: SparkSession,
    data_dir: str,
    replies: str | None = None,
    verdicts: str | None = None,
    max_list_length: int = MAX_LIST_LENGTH,
    judge: Judge | None = None,
) -> DataFrame:
    """Judge every vendor's catalogue in prompt-sized batches, and save one verdict per vendor.

    A vendor is an outlier if any batch has a positive verdict, and a non-outlier only if every batch has a negative
    one. By default, responses are replayed from the judge_batch_replies log.
    """
    orders = load(spark, data_dir, "purchase_orders")
    judge = judge or LoggedJudge(
        load(spark, data_dir, "judge_batch_replies"), match_on=["vendor", "batch_no"]
    )
    batches = checkpoint(pack_products(orders, max_list_length))
    saved_replies = open_output_table(spark, replies, "replies").replace(
        call_judge(batches, judge)
    )
    vendors = orders.selectExpr("vendor_name AS vendor").dropna().distinct()
    return open_output_table(spark, verdicts, "verdicts").replace(
        combine_batch_verdicts(vendors, with_verdicts(saved_replies))
    )


def resume_judging(
    spark: SparkSession,
    data_dir: str,
    replies: str | None = None,
    stopped_at: str = "2025-10-01T00:00:00Z",
) -> DataFrame:
    """Replay an interrupted judging run and its restart, skipping requests that already have a saved response.

    Each run saves the earliest successful call per request within its own time range. A request's `state` is 'kept'
    if the first run completed it, 'resumed' if the restart did, and 'open' otherwise.
    """
    requests = _select_request_lists(load(spark, data_dir, "judge_requests"))
    call_log = load(spark, data_dir, "judge_replies")
    replies_table = open_output_table(spark, replies, "replies")
    is_before_stop = F.col("called_at") < F.lit(stopped_at).cast("timestamp")
    for state, calls in (
        ("kept", call_log.where(is_before_stop)),
        ("resumed", call_log.where(~is_before_stop)),
    ):
        judge = LoggedJudge(calls, match_on=["request_id"], choose=first_success)
        answer_open_requests(
            requests.withColumn("state", F.lit(state)), replies_table, judge
        )
    responses = replies_table.read().select(
        "request_id", "state", "call_id", "response"
    )
    return (
        requests.drop("products")
        .join(responses, "request_id", "left")
        .fillna({"state": "open"})
    )


def upsert_vendor_verdicts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    old_version: str = CURRENT_VERSION,
    new_version: str = "2",
) -> DataFrame:
    """Upsert verdicts from a new judge version, keeping the existing verdict wherever the new version failed.

    A vendor's `action` is 'inserted', 'updated' or 'kept'. If `target` does not exist, it is first initialised
    with the old version's verdicts.
    """
    call_log = load(spark, data_dir, "judge_replies")
    verdicts_table = open_output_table(spark, target, "verdicts")

    def get_latest_verdicts(version: str) -> DataFrame:
        calls = successful_calls(call_log, version)
        calls = calls.select(
            "vendor",
            "model_version",
            *CALL_ORDER,
            verdict("response").alias("is_outlier")
        )
        return (
            get_latest_by_key(
                calls, ["vendor"], [F.isnotnull("is_outlier"), *CALL_ORDER]
            )
            .drop("called_at")
            .dropna()
        )

    current_verdicts = verdicts_table.read_or_create(
        lambda: get_latest_verdicts(old_version)
    )
    return verdicts_table.replace(
        upsert_verdicts(current_verdicts, get_latest_verdicts(new_version))
    )


def _select_request_lists(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", "vendor", parse_product_list().alias("products")
    )

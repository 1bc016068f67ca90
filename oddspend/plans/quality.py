"""Jobs that profile and validate input data before a run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.metrics import is_labelled, total
from oddspend.functions.text import embedding_text, loose_name
from oddspend.functions.times import utc_month
from oddspend.functions.vectors import vector_validation_error
from oddspend.operators.detector import BY_VENDOR
from oddspend.operators.group_models import coverage
from oddspend.operators.shards import salted_join
from oddspend.sources.dataset import open_input_table, load
from oddspend.sources.schemas import (
    VECTOR_COLUMN,
    make_unique_column_name,
    require_columns,
)
from oddspend.sources.scratch import checkpoint
from oddspend.sources.tables import open_output_table

# HyperLogLog sketches of 2^14 registers have a standard error of about 0.8%.
_SKETCH_BITS = 14


def quarantine_order_lines(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    quarantine: str | None = None,
    clean: str | None = None,
) -> DataFrame:
    """Split embedded lines into a clean table and a quarantine table that records why a line cannot be scored.

    Returns the quarantined lines with the first `problem` that applies: 'no_vendor', 'no_vector',
    'wrong_length', 'null_value' or 'not_finite'.
    """
    lines = open_input_table(spark, data_dir, "embedded_orders", source).read()
    require_columns(
        lines,
        f"line_id bigint, vendor_name string, {VECTOR_COLUMN} array<double>",
        "the quarantine",
    )
    error = F.when(F.isnull("vendor_name"), "no_vendor").otherwise(
        vector_validation_error(VECTOR_COLUMN)
    )
    open_output_table(spark, clean, "clean").replace(lines.where(BY_VENDOR.can_fit()))
    error_column = make_unique_column_name("problem", "quarantine_", lines.columns)
    invalid_lines = lines.where(~BY_VENDOR.can_fit()).withColumn(error_column, error)
    quarantined = open_output_table(spark, quarantine, "quarantine").replace(
        invalid_lines
    )
    return quarantined.selectExpr(
        "line_id",
        "vendor_name",
        f"{error_column} AS problem",
        f"array_size({VECTOR_COLUMN}) AS vector_length",
    )


def validate_labelled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the labelled set before evaluation for missing inputs, duplicate vendors and invalid or conflicting labels.

    Returns one row per case and failed check. Valid cases produce no rows.
    """
    cases = load(spark, data_dir, "labelled_vendors")
    label = F.col("ground_truth")
    duplicate_vendors = (
        cases.groupBy("vendor")
        .agg(
            F.count("*").alias("cases"),
            (F.max(label == 0) & F.max(label == 1)).alias("disputed"),
        )
        .where(F.col("cases") > 1)
    )
    checks = {
        "no_vendor": F.isnull("vendor"),
        "no_products": ~F.exists("products", F.isnotnull).eqNullSafe(True),
        "null_item": F.exists("products", F.isnull),
        "bad_label": ~is_labelled(),
        "repeated_vendor": F.isnotnull("cases"),
        "conflicting_label": is_labelled() & F.col("disputed"),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    joined_cases = salted_join(cases, duplicate_vendors, ["vendor"], "left")
    return joined_cases.select(
        "case_id", F.explode(failed_checks).alias("problem"), "vendor"
    )


def profile_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw table in one scan: row, null and exact distinct counts, and string lengths."""
    orders = load(spark, data_dir, "purchase_orders")

    def profile_column(name: str, dtype: str) -> Column:
        text = F.col(name) if dtype == "string" else F.lit(None).cast("string")
        return F.struct(
            F.lit(name.lower()).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_distinct(name).alias("distinct_count"),
            F.when(F.lit(dtype == "string"), F.count_if(text == "")).alias(
                "empty_count"
            ),
            F.max(F.length(text)).alias("max_length"),
        )

    profiles = F.array(*(profile_column(name, dtype) for name, dtype in orders.dtypes))
    return orders.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def approx_workload_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of vendors, products and texts to embed, as a cheap way to budget model calls.

    Returns one row per UTC load month, plus an 'all' row that merges the monthly sketches. Row counts are exact.
    """
    sketch_inputs = {
        "vendor_count": F.col("vendor_name"),
        "product_count": F.col("psg_description"),
        "text_count": embedding_text(),
    }
    # Hash values first because HLL sketches ignore empty strings, which must be counted here.
    sketches = [
        F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        ).alias(name)
        for name, value in sketch_inputs.items()
    ]
    monthly = (
        load(spark, data_dir, "purchase_orders")
        .groupBy(utc_month("loaded_at").alias("period"))
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    overall = monthly.agg(
        F.lit("all").alias("period"),
        total("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    return monthly.unionByName(overall).withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_inputs}
    )


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which vendors have too few lines or distinct vectors for the detector to find anomalies.

    A vendor's `coverage` is 'no_vectors', 'single_line', 'exact_fit' (two components reconstruct all its vectors)
    or 'scorable'. Only 'scorable' vendors can have flagged lines.
    """
    return coverage(load(spark, data_dir, "embedded_orders"))


def vendor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor name variants, whose lines are scored separately from the rest of the vendor's history.

    Names are grouped ignoring case and surrounding whitespace. The canonical name (`usual_name`) is the one with the
    most embedded lines, with ties broken by sort order. Returns one row per non-canonical variant.
    """
    lines = load(spark, data_dir, "embedded_orders").where(F.isnotnull("vendor_name"))
    variants = lines.groupBy("vendor_name").agg(F.count("*").alias("line_count"))
    variants = checkpoint(variants.withColumn("name", loose_name("vendor_name")))
    canonical_names = variants.groupBy("name").agg(
        F.min_by("vendor_name", F.struct(-F.col("line_count"), "vendor_name")).alias(
            "usual_name"
        ),
        F.max("line_count").alias("usual_line_count"),
    )
    return (
        salted_join(variants, canonical_names, ["name"])
        .where(F.col("vendor_name") != F.col("usual_name"))
        .drop("name")
    )

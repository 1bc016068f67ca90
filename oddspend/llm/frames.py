"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddspend.session import can_broadcast
from oddspend.sources.scratch import checkpoint_to_parquet

# Estimated size of one numeric value in a broadcast hash table, including its share of the row overhead.
_BYTES_PER_NUMERIC_VALUE = 24


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows that share a doc_id."""
    return F.xxhash64(text_or_empty()).alias("version")


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null doc_id, since results cannot be traced back to them."""
    return docs.where(F.isnotnull("doc_id"))


def select_with_doc_id(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `doc_id` and `columns` where doc_id is not null. Other columns are dropped to avoid name collisions."""
    return drop_null_doc_ids(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), *columns
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, which is also the maximum useful number of salt buckets."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    n_lookup_rows: int,
    key: str,
    salt_by: str,
    how: str,
) -> DataFrame:
    """Perform a skew-safe inner or left join of `df` with a numeric `lookup` table that has one row per key.

    The lookup is broadcast if `n_lookup_rows` is small enough. Otherwise the join key is salted by the `salt_by`
    column, and each lookup row is replicated only for the salts that occur with its key.
    """
    if can_broadcast(
        df.sparkSession, n_lookup_rows * len(lookup.columns) * _BYTES_PER_NUMERIC_VALUE
    ):
        return df.join(F.broadcast(lookup), key, how)
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, balanced: bool
) -> DataFrame:
    """Return a deterministic random sample of distinct (`label`, `text`) pairs, joining `labels` on doc_id.

    The sample is capped at `max_rows` label rows and `max_bytes` of text, and texts are never truncated. If
    `balanced`, each label gets an equal share, provided it has enough rows. Label rows containing a null are ignored.
    Rows are sampled by id, so the texts are scanned only once.
    """
    candidates = labels.select(F.col("doc_id").cast("long"), "label").dropna()
    candidates = candidates.withColumn(
        "class", F.xxhash64("label" if balanced else F.lit(0))
    )
    class_counts = candidates.groupBy("class").count()
    expected_rank = (
        F.pmod(F.xxhash64("doc_id", "label"), F.lit(1 << 52))
        / (1 << 52)
        * F.col("count")
    )
    sampled_labels = (
        join_lookup(
            candidates, class_counts, class_counts.count(), "class", "doc_id", "inner"
        )
        .select("doc_id", "label", expected_rank.alias("rank"))
        .where(F.col("rank") < 2 * max_rows)
        .distinct()
        .orderBy("rank", "doc_id")
        .limit(max_rows)
    )
    texts = select_with_doc_id(docs, text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = (
        texts.where(F.octet_length("text") <= max_bytes)
        .groupBy("label", "text")
        .agg(F.min("rank").alias("rank"))
    )
    texts = checkpoint_to_parquet(texts, "sample")
    running_totals = texts.select(
        "rank",
        F.sum(F.octet_length("text")).over(Window.orderBy("rank")).alias("bytes"),
    )
    (max_rank,) = (
        running_totals.where(F.col("bytes") <= max_bytes).agg(F.max("rank")).first()
    )
    return texts.where(F.col("rank") <= F.lit(max_rank)).drop("rank")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside array functions, Spark would re-evaluate it on each use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]

"""Jobs that train lightweight local models.

Each job trains only on data available before `test_from`, saves the model, then reloads it to predict on every
row. The `role` column records whether a row is in the 'train' split or the held-out 'test' split.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.metrics import is_labelled
from oddspend.functions.vectors import cosine, is_valid_vector
from oddspend.models.classifiers import WORD_FEATURES, LearnedJudge, LineClassifier
from oddspend.models.word_vectors import WordVectorEmbedder
from oddspend.operators.labels import get_line_labels
from oddspend.operators.ordering import get_earliest_by_key
from oddspend.sources.dataset import load
from oddspend.sources.schemas import CALL_ORDER, TEXT_COLUMN, VECTOR_COLUMN
from oddspend.sources.scratch import checkpoint, new_scratch_path
from oddspend.sources.tables import open_output_table

TEST_FROM = "2025-10-01T00:00:00Z"


def learn_vendor_judge(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    version: str = "1",
    test_from: str = TEST_FROM,
    features: int = WORD_FEATURES,
) -> DataFrame:
    """Train a local judge with no per-call cost on the labelled product lists, and score every case.

    Scores range from 0 to 1 and depend only on which words occur in a list. Words are hashed into `features` buckets.
    """
    split = _assign_split(is_labelled(), "labelled_at", test_from, "unlabelled")
    cases = load(spark, data_dir, "labelled_vendors").withColumn("role", split)
    folder = folder or new_scratch_path(spark, "learned-judge")
    LearnedJudge.train(cases.where(F.col("role") == "train"), version, features).save(
        folder
    )
    return (
        LearnedJudge.load(folder, version)
        .score(cases)
        .select("case_id", "role", "score", "model_prediction")
    )


def learn_line_classifier(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Train an improper-purchase classifier on audited line embeddings, and score every line with a valid vector.

    Unlike the detector, this also covers vendors with too few lines to fit a per-vendor model.
    """
    lines = (
        load(spark, data_dir, "embedded_orders")
        .where(is_valid_vector(VECTOR_COLUMN))
        .select("line_id", VECTOR_COLUMN)
    )
    labels = get_line_labels(load(spark, data_dir, "line_audits"))
    split = _assign_split(is_labelled(), "audited_at", test_from, "unlabelled")
    folder = folder or new_scratch_path(spark, "line-classifier")
    LineClassifier.train(lines.join(labels.where(split == "train"), "line_id")).save(
        folder
    )
    scored_lines = (
        LineClassifier.load(folder).score(lines).join(labels, "line_id", "left")
    )
    return scored_lines.select(
        "line_id", split.alias("role"), "score", "model_prediction"
    )


def learn_text_embedder(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Train a local embedder on the embedding model's call log, as a fallback for failed calls.

    Returns one row per distinct logged text, with the `predicted` vector and its `cosine` similarity to the model's
    earliest valid, non-zero embedding. Texts without such an embedding have the role 'unanswered'.
    """
    is_valid_nonzero = is_valid_vector("embedding") & (
        (F.array_min("embedding") < 0) | (F.array_max("embedding") > 0)
    )
    calls = load(spark, data_dir, "embedding_replies").select(
        F.col("input_text").alias(TEXT_COLUMN),
        F.when(is_valid_nonzero, F.col("embedding")).alias("answer"),
        *CALL_ORDER
    )
    split = _assign_split(F.isnotnull("answer"), "called_at", test_from, "unanswered")
    texts = get_earliest_by_key(calls, [TEXT_COLUMN], [F.isnull("answer"), *CALL_ORDER])
    texts = checkpoint(texts.select(TEXT_COLUMN, "answer", split.alias("role")))

    embedder = WordVectorEmbedder.train(
        texts.where(F.col("role") == "train").withColumnRenamed("answer", VECTOR_COLUMN)
    )
    reloaded_embedder = WordVectorEmbedder(
        open_output_table(spark, target, "word-vectors").replace(embedder.table)
    )
    return reloaded_embedder.embed_distinct(texts).select(
        F.col(TEXT_COLUMN).alias("input_text"),
        "role",
        F.col(VECTOR_COLUMN).alias("predicted"),
        cosine(VECTOR_COLUMN, "answer").alias("cosine"),
    )


def _assign_split(
    has_label: Column, timestamp_column: str, test_from: str, unlabelled_value: str
) -> Column:
    is_before_cutoff = F.col(timestamp_column) < F.lit(test_from).cast("timestamp")
    return (
        F.when(~has_label, unlabelled_value)
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )

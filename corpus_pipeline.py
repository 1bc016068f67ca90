"""Pipeline that turns raw documents into packed training tokens.

Each stage takes the previous stage's output, plus the data directory for loading any other tables it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.llm.decontamination import drop_contaminated
from oddspend.llm.language import fit_language_model, filter_by_language
from oddspend.llm.near_duplicates import drop_near_duplicates
from oddspend.llm.packing import chunk_documents, pack_chunks
from oddspend.llm.personal_data import redact_personal_data
from oddspend.llm.queries import BYTE_TOKENIZER, END_ID, SEQUENCE_TOKENS, table
from oddspend.llm.tokens import resolve_tokenizer_path
from oddspend.sources.scratch import checkpoint_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the `lang` labels and keep the documents it identifies confidently.

    Drops rows with a null doc_id or with text that is null, empty or has no letters. A null lang only excludes a row
    from training, but if no row is labelled, no language is recognised. Duplicate rows and extra columns are preserved.
    """
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_kind(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest doc_id in each cluster of exact and near duplicates.

    Duplicate rows collapse to one. Null and empty texts never match other documents. Extra columns are preserved.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Null and empty texts are treated as uncontaminated. Duplicate rows and extra columns are preserved.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders such as `[EMAIL]` and recompute `n_chars`.

    Null and empty texts are unchanged. Duplicate rows and extra columns are preserved.
    """
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk of token ids a sequence and an offset within it.

    Null or empty text encodes to just the end token. Duplicate rows are packed separately; extra columns are dropped.
    """
    return pack_chunks(
        chunk_documents(
            docs, resolve_tokenizer_path(BYTE_TOKENIZER), END_ID, SEQUENCE_TOKENS
        ),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_kind),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to shared storage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs

"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) for a
subset of them, and `benchmark` (item_id, text). Tokenizer files are resolved from the TOKENIZER_DIR variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.llm.decontamination import find_contamination
from oddspend.llm.language import fit_language_model, identify_languages
from oddspend.llm.licenses import scan_licenses
from oddspend.llm.near_duplicates import near_duplicates
from oddspend.llm.packing import chunk_documents, pack_chunks
from oddspend.llm.personal_data import RULES, find_personal_data
from oddspend.llm.quality_classifier import fit_quality_model, grade_documents
from oddspend.llm.quality_rules import apply_quality_rules
from oddspend.llm.token_files import read_token_files, write_token_files
from oddspend.llm.tokens import resolve_tokenizer_path
from oddspend.sources.dataset import open_input_table
from oddspend.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
BEST_GRADE = 3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return open_input_table(spark, data_dir, name).read()


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document and select those likely to have the highest grade.

    The two labels combine into four grades: 0 is low quality and toxic, 1 low quality and non-toxic, 2 high quality
    and toxic, and 3 high quality and non-toxic.
    """
    docs = table(spark, data_dir, "documents")
    ratings = table(spark, data_dir, "labels").selectExpr(
        "doc_id", "2 * quality + 1 - toxic AS grade"
    )
    return grade_documents(docs, fit_quality_model(docs, ratings), BEST_GRADE)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per rule, a digest of its rule spans, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("rule_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, RULES),
        F.sha2(format_spans(F.col("rule_spans")), 256).alias("base_sha256"),
        format_spans(F.concat("rule_spans", "learned_spans")).alias("spans"),
        F.size("learned_spans").cast("long").alias("n_learned"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are `held_out` from training to measure accuracy."""
    docs = table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document chunks into training sequences, replacing each chunk's token IDs with a checksum."""
    chunks = chunk_documents(
        table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
        SEQUENCE_TOKENS,
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files in `output_dir`, then read back each document's location and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        table(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as kept or rejected, with cutoffs calibrated to retain 95% of each language's good documents."""
    labels = table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    return apply_quality_rules(
        table(spark, data_dir, "documents"), labels, stratum="lang"
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "broken_rules", "cutoffs"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination by reporting the benchmark items found in each document."""
    return find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )

"""Compression-based language identification: predict the language whose byte model gives the shortest code length."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.llm.frames import drop_null_doc_ids, labelled_sample, select_with_doc_id
from oddspend.llm.ppm import MAX_ORDER, ContextTree, byte_grams
from oddspend.llm.words import map_texts
from oddspend.operators.grouped import Batches

UNDETERMINED = "und"

_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one context tree per language."""

    trees: dict[str, ContextTree]
    order: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of non-null texts, returning the fields described in `identify_languages`."""
        bits = np.zeros((len(texts), max(len(self.trees), 1)))
        for grams, starts, rows in byte_grams(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for lang_idx, tree in enumerate(self.trees.values()):
                np.add.at(
                    bits[:, lang_idx],
                    rows,
                    np.add.reduceat(tree.code_lengths(unique_grams)[indices], starts),
                )

        min_bits = bits.min(axis=1)
        lengths = pc.binary_length(texts).to_numpy()
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        is_known = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.trees)
        language = pa.array([*self.trees, UNDETERMINED]).take(
            np.where(is_known, bits.argmin(axis=1), len(self.trees))
        )
        fields = [
            language,
            pa.array(posterior * is_known),
            pa.array(min_bits / np.maximum(lengths, 1), mask=~is_known),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )

    def column(self) -> Column:
        """Return a column that applies `predict` to each document's text."""
        return map_texts(
            self.predict,
            "lang_pred string, score double, bits_per_byte double",
            slice_bytes=_SLICE_BYTES,
        )


def fit_language_model(
    labelled_docs: DataFrame,
    order: int = 3,
    max_rows: int = 12_000,
    max_bytes: int = 32 << 20,
    max_grams: int = 2_000_000,
) -> LanguageModel:
    """Fit one context tree per `lang` on the `text` of labelled rows, using contexts of up to `order` bytes.

    Training uses a random sample of at most `max_rows` distinct rows and `max_bytes` of untruncated text, balanced
    across languages. Rows missing a doc_id, lang or text are ignored. The model is shipped to every task, so more
    than `max_grams` distinct highest-order n-grams raises a ValueError.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}, not {order}")

    def count_grams(batches: Batches) -> Batches:
        for batch in batches:
            for lang in batch["lang"].unique():
                for block, _, _ in byte_grams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    grams, counts = np.unique(block, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(grams)),
                            "gram": grams,
                            "count": counts,
                        }
                    )

    labels = labelled_docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    gram_counts = (
        labelled_sample(labelled_docs, labels, max_rows, max_bytes, balanced=True)
        .toDF("lang", "text")
        .mapInArrow(count_grams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .limit(max_grams + 1)
        .toArrow()
    )
    if gram_counts.num_rows > max_grams:
        raise ValueError(
            f"The model would have over {max_grams} grams; lower order or max_bytes, or raise max_grams"
        )
    trees = {}
    for lang in sorted(gram_counts["lang"].unique().to_pylist()):
        lang_counts = gram_counts.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's predicted language `lang_pred`, with its posterior `score` and `bits_per_byte`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model is empty. Ties are broken
    alphabetically. Duplicate rows each get a result. Rows with a null doc_id are dropped, and extra columns are
    ignored. No shuffle is required.
    """
    return select_with_doc_id(docs, model.column().alias("language")).select(
        "doc_id", "language.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.9,
    max_bits_per_byte: float = 7.0,
) -> DataFrame:
    """Keep rows confidently classified as one of `languages` (default: any in the model), preserving all columns.

    Besides `und`, this drops texts where the top languages nearly tie, and texts that compress poorly even under the
    best model, such as those in a script not seen in training.
    """
    allowed_languages = list(model.trees if languages is None else languages)
    return (
        drop_null_doc_ids(docs)
        .select(F.struct("*").alias("row"), model.column().alias("language"))
        .where(F.col("language.lang_pred").isin(allowed_languages))
        .where(
            (F.col("language.score") >= min_score)
            & (F.col("language.bits_per_byte") <= max_bits_per_byte)
        )
        .select("row.*")
    )

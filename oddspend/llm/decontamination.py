"""Detect benchmark items in training documents: retrieve with BM25, then verify question and answer overlap.

Documents are split into overlapping passages of two strides, and items are indexed as entries of at most one stride,
so a copied entry is always fully contained in some passage. Every passage of every document is a query. Documents
are never copied: the index is broadcast one size-limited shard at a time, and only the matches are materialised.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from oddspend.llm.bm25 import Bm25Index
from oddspend.llm.frames import (
    drop_null_doc_ids,
    select_with_doc_id,
    text_hash,
    text_or_empty,
)
from oddspend.llm.words import (
    materialise_text_results,
    distinct,
    gram_hashes,
    map_texts,
    lengths_to_offsets,
    term_hashes,
)
from oddspend.operators.ordering import add_running_total
from oddspend.session import MAX_BROADCAST_BYTES, get_size_limit
from oddspend.sources.scratch import checkpoint_to_parquet

# Upper bound on index size per item word: its hash, its n-gram hash, a term, a posting and a cell.
_BYTES_PER_WORD = 80

_METRIC_FIELDS = [
    (name, pa.float64()) for name in ("score", "question_overlap", "answer_overlap")
]
_MATCHES_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), *_METRIC_FIELDS, ("leaked", pa.bool_())])
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether an item has leaked into a document.

    A passage retrieves an item if it reaches `min_score` times the self-match score of one of the item's entries.
    The item has leaked if at least `min_overlap` of both its question and its answer words are covered by n-grams of
    `run_words` words that also occur near that passage. Items shorter than `min_item_words` can match by chance and
    are not indexed.
    """

    stride: int = 64
    min_score: float = 0.4
    min_overlap: float = 0.5
    run_words: int = 3
    min_item_words: int = 6


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each document's `contaminated` flag, leaked `item_ids` and all retrieved `matches`.

    `items` has an `item_id` and either `question` and `answer` or a single `text`, which is treated as a completion
    task: the first half is the question and the rest the answer. A null or empty part requires no overlap, and items
    are deduplicated. Words are case-insensitive alphanumeric sequences. Null or empty documents are clean, as are all
    documents if there are no items. Duplicate rows each get a result. Rows with a null doc_id are dropped, and extra
    columns are ignored.
    """
    last_matches, prior_matches = _search_shards(docs, items, rule)
    df = select_with_doc_id(docs, text_hash(), last_matches.alias("matches"))
    if prior_matches is not None:
        prior_by_doc = prior_matches.groupBy("doc_id", "version").agg(
            F.flatten(F.collect_list("matches")).alias("earlier")
        )
        df = df.join(prior_by_doc, ["doc_id", "version"], "left")
        df = df.withColumn(
            "matches", F.coalesce(F.concat("earlier", "matches"), "matches")
        )
    leaked = F.filter("matches", lambda match: match.leaked)
    return df.select(
        "doc_id",
        (F.size(leaked) > 0).alias("contaminated"),
        F.sort_array(F.array_distinct(leaked.item_id)).alias("item_ids"),
        F.sort_array("matches").alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Keep the rows that `find_contamination` reports as clean, preserving all columns."""
    last_matches, prior_matches = _search_shards(docs, items, rule)
    clean_docs = drop_null_doc_ids(docs).where(
        ~F.array_contains(last_matches.leaked, True)
    )
    if prior_matches is None:
        return clean_docs
    leaks = prior_matches.where(F.array_contains("matches.leaked", True))
    df = select_with_doc_id(clean_docs, text_hash(), F.struct("*").alias("row"))
    return df.join(leaks, ["doc_id", "version"], "left_anti").select("row.*")


def _search_shards(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule
) -> tuple[Column, DataFrame | None]:
    """Return the last shard's matches as a column over `docs`, and the materialised matches of any prior shards."""
    last_matches = F.array().cast(from_arrow_type(_MATCHES_TYPE))
    prior_matches = []
    for shard_idx, shard in enumerate(_shards(items, rule)):
        if shard_idx:
            matched = select_with_doc_id(
                docs, text_hash(), last_matches.alias("matches")
            ).where(F.size("matches") > 0)
            prior_matches.append(
                materialise_text_results(
                    matched.dropDuplicates(["doc_id", "version"]), "matches"
                )
            )
        last_matches = shard.column()
    return last_matches, (
        reduce(DataFrame.union, prior_matches) if prior_matches else None
    )


class _IndexShard:
    """A shard of benchmark items and its BM25 index."""

    def __init__(
        self,
        items: pa.Table,
        idf: pd.Series,
        mean_length: float,
        rule: ContaminationRule,
    ):
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_numpy()
        self._words = [words.view(np.uint64) for words in items["words"].to_numpy()]
        self._runs = [
            gram_hashes(words, min(rule.run_words, len(words))) for words in self._words
        ]
        entries = [
            (entry, item)
            for item, words in enumerate(self._words)
            for entry in np.split(
                words,
                np.flatnonzero(np.diff(_entry_numbers(len(words), rule.stride))) + 1,
            )
        ]
        # Entries of similar length have similar impact scores, so sorting keeps the block-max bounds tight.
        entries.sort(key=lambda pair: len(pair[0]))
        self._item_of = [item for _, item in entries]
        self._index = Bm25Index([entry for entry, _ in entries], idf, mean_length)

    def column(self) -> Column:
        """Return a column with each document's best match per retrieved item."""
        return map_texts(self._match, from_arrow_type(_MATCHES_TYPE).simpleString())

    def _match(self, texts: pa.Array) -> pa.Array:
        stride = self._rule.stride
        words, offsets = term_hashes(texts)
        passage_offsets = lengths_to_offsets(
            np.maximum(-(-np.diff(offsets) // stride) - 1, 1)
        )
        best_matches = [{} for _ in range(len(texts))]
        queries = self._queries(words, offsets, passage_offsets)
        get_ngrams = cache(partial(gram_hashes, words))
        for passage, entry, score in self._index.search(*queries, self._rule.min_score):
            row, item = (
                passage_offsets.searchsorted(passage, "right") - 1,
                self._item_of[entry],
            )
            # A long item gets a hit for every entry. Once overlap is complete, only a higher score improves the match.
            if best_matches[row].get(item, ()) > (1.0, score):
                continue
            passage_start = offsets[row] + (passage - passage_offsets[row]) * stride
            item_len = len(self._words[item])
            start = max(passage_start - item_len, offsets[row])
            end = min(passage_start + 2 * stride + item_len, offsets[row + 1])
            ngram_size = min(self._rule.run_words, item_len)
            overlaps = self._overlaps(
                item,
                get_ngrams(ngram_size)[start : max(end - ngram_size + 1, start)],
                ngram_size,
            )
            best_matches[row][item] = max(
                best_matches[row].get(item, ()), (min(overlaps), score, *overlaps)
            )
        matches = [
            [
                (self._item_ids[item], *metrics, overlap >= self._rule.min_overlap)
                for item, (overlap, *metrics) in hits.items()
            ]
            for hits in best_matches
        ]
        return pa.array(matches, _MATCHES_TYPE)

    def _queries(
        self, words: np.ndarray, offsets: np.ndarray, passage_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct (passage, indexed term) pairs. Each word belongs to at most two passages."""
        terms = self._index.term_numbers(words)
        positions = np.flatnonzero(terms >= 0)
        row = np.repeat(
            np.arange(len(offsets) - 1), np.diff(positions.searchsorted(offsets))
        )
        passage_idx = (
            passage_offsets[row] + (positions - offsets[row]) // self._rule.stride
        )
        passages = np.stack(
            [
                np.maximum(passage_idx - 1, passage_offsets[row]),
                np.minimum(passage_idx, passage_offsets[row + 1] - 1),
            ]
        )
        return np.divmod(
            distinct((passages * self._index.n_terms + terms[positions]).ravel()),
            self._index.n_terms,
        )

    def _overlaps(
        self, item: int, context_ngrams: np.ndarray, ngram_size: int
    ) -> list[float]:
        ngram_set = set(context_ngrams.tolist())
        answer_start = self._question_words[item]
        covered = np.convolve(
            [ngram in ngram_set for ngram in self._runs[item].tolist()],
            np.ones(ngram_size),
        )
        return [
            np.count_nonzero(part) / len(part) if len(part) else 1.0
            for part in (covered[:answer_start], covered[answer_start:])
        ]


def _shards(items: DataFrame, rule: ContaminationRule) -> Iterator[_IndexShard]:
    """Yield index shards small enough to broadcast. All use benchmark-wide statistics, so scores are comparable."""
    items = checkpoint_to_parquet(
        _tokenize_items(items).where(F.col("n_words") >= max(rule.min_item_words, 1)),
        "items",
    )
    n_entries = F.ceil(F.col("n_words") / rule.stride)
    total_words, total_entries = items.agg(F.sum("n_words"), F.sum(n_entries)).first()
    if not total_words:
        return

    def get_entry_words(entry: Column) -> Column:
        start, end = (
            F.ceil((entry + step) * F.col("n_words") / n_entries).cast("int")
            for step in (0, 1)
        )
        return F.array_distinct(
            F.transform(F.sequence(start, end - 1), lambda i: F.col("words")[i])
        )

    words_by_entry = F.transform(F.sequence(F.lit(0), n_entries - 1), get_entry_words)
    doc_freqs = (
        items.select(F.explode(F.flatten(words_by_entry)).alias("word"))
        .groupBy("word")
        .count()
    )
    idf = doc_freqs.select(
        "word",
        F.log1p((total_entries - F.col("count") + 0.5) / (F.col("count") + 0.5)).alias(
            "idf"
        ),
    )

    shard_words = max(
        get_size_limit(items.sparkSession, MAX_BROADCAST_BYTES) // _BYTES_PER_WORD, 1
    )
    if total_words <= shard_words:
        shards = [(items, idf)]
    else:
        shards = _split_into_shards(
            items, checkpoint_to_parquet(idf, "idf"), total_words, shard_words
        )
    for shard_items, shard_idf in shards:
        if items_table := shard_items.toArrow():
            weights = shard_idf.toArrow()
            weights = pd.Series(
                weights["idf"].to_numpy(), weights["word"].to_numpy().view(np.uint64)
            )
            yield _IndexShard(items_table, weights, total_words / total_entries, rule)


def _split_into_shards(
    items: DataFrame, idf: DataFrame, total_words: int, shard_words: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    with_offsets = checkpoint_to_parquet(
        add_running_total(items, [], ["item_id", "question_words", "words"], "n_words"),
        "items",
    )
    for start in range(0, total_words, shard_words):
        shard_items = with_offsets.where(
            F.col("before").between(start, start + shard_words - 1)
        )
        yield shard_items, idf.join(
            shard_items.select(F.explode("words").alias("word")).distinct(), "word"
        )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return each distinct item's hashed `words`, total word count and question word count."""

    def hash_words(texts: pa.Array) -> pa.Array:
        words, offsets = term_hashes(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), words.view(np.int64))

    def tokenize(column: str) -> Column:
        return map_texts(
            hash_words, "array<long>", F.coalesce(column, F.lit(""))
        ).alias(column)

    item_id = F.col("item_id").cast("long")
    if {"question", "answer"} <= set(items.columns):
        tokenized = items.select(item_id, tokenize("question"), tokenize("answer"))
        words, question_words = F.concat("question", "answer"), F.size("question")
    else:
        tokenized = items.select(item_id, tokenize("text"))
        words, question_words = F.col("text"), F.ceil(F.size("text") / 2)
    output_cols = (
        words.alias("words"),
        F.size(words).alias("n_words"),
        question_words.alias("question_words"),
    )
    return tokenized.select("item_id", *output_cols).distinct()


def _entry_numbers(n_words: int, stride: int) -> np.ndarray:
    """Return the entry index of each item word. Entries are evenly sized, as a very short one would match anything."""
    return np.arange(n_words) * -(-n_words // stride) // n_words

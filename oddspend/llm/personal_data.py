"""Detect personal data (PII) with regex rules, then bootstrap more identifiers from the contexts of the matches.

Rules match email addresses, IP addresses, card numbers and phone numbers. These seed a bootstrap over the bipartite
graph of candidate identifiers and their surrounding words: a context that mostly contains known identifiers becomes
a pattern, and its other candidates become known identifiers. Everything runs in Spark SQL.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.llm.frames import (
    join_lookup,
    let,
    select_with_doc_id,
    text_hash,
    text_or_empty,
)
from oddspend.sources.scratch import checkpoint_to_parquet

# The kind assigned to every span found by the bootstrap.
LEARNED_SPAN_KIND = "identifier"

_MIN_IDENTIFIER_LENGTH = 7
_CONTEXT_CHARACTERS = 40
_PREFIX_SUM_BLOCK_SIZE = 64

# Decoding UTF-32 strips one leading byte order mark, so prepend this one to each segment to preserve its content.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")

# The bootstrap stops when an iteration adds no identifiers and raises the mean learned confidence by at most this.
_CONVERGENCE_TOLERANCE = 0.01


class _DetectionRule(NamedTuple):
    pattern: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    reversed_digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    weighted_digits = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    luhn_sum = F.aggregate(
        weighted_digits,
        F.lit(0),
        lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x),
    )
    return F.when(
        F.length(_extract_digits(value)).between(16, 19), luhn_sum % 10 == 0
    ).otherwise(False)


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows without changing the matches.
RULES = {
    "email": _DetectionRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    "ip": _DetectionRule(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    "card": _DetectionRule(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _DetectionRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}

# A candidate identifier is either a sequence of short digit groups, stopping before any dotted quad, or a single
# token containing a digit or an at sign.
_DIGIT_GROUPS = r"\+?\(?[0-9]{1,5}+\)?(?:(?! (?:[0-9]{1,3}\.){3}[0-9])[ .-]\(?[0-9]{1,5}+(?![\w@])\)?)++"
_CODE = r"[A-Za-z._%+/-]*+[0-9@][A-Za-z0-9]*+(?:[._%+/@-][A-Za-z0-9]++)*+"
_CANDIDATE = rf"(?<![\w.%+/@-])(?:{_DIGIT_GROUPS}|{_CODE})"


@dataclass(frozen=True)
class BootstrapConfig:
    """Confidence settings for the identifier bootstrap.

    A seed has confidence 1. A context's confidence is the total confidence of its distinct candidates, divided by
    their count plus the smoothing term `doubt`. A context that reaches `min_confidence` becomes a pattern and
    propagates its confidence to those candidates, reduced by the fraction `decay` with each hop from the seeds.
    """

    min_confidence: float = 0.8
    doubt: float = 1.0
    decay: float = 0.05


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each document's `rule_spans` and `learned_spans` as arrays of (kind, start, end) structs.

    Offsets are zero-based code points, with an exclusive end. Rule spans are the leftmost non-overlapping matches of
    each kind that pass validation, ordered by `RULES` and then by position. Learned spans are ordered by position
    and never duplicate a rule span. `seeds` may supply additional known identifiers in a `value` column.

    Null or empty text has no spans. A candidate counts once per context, so duplicate documents add no evidence.
    Duplicate rows each get a result. Rows with a null doc_id and any extra columns are ignored.
    """
    return _detect_spans(docs, seeds, config).drop("version")


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping or adjacent spans are merged into one placeholder. Texts without spans (including nulls) and all
    other columns are unchanged.
    """
    spans = F.concat("rule_spans", "learned_spans").alias("spans")
    detections = (
        _detect_spans(docs, seeds, config)
        .select("doc_id", "version", spans)
        .where(F.size("spans") > 0)
    )
    text = F.when(F.isnull("spans"), F.col("row.text")).otherwise(
        _redact_spans(F.col("row.text"), F.col("spans"))
    )
    return (
        select_with_doc_id(docs, text_hash(), F.struct("*").alias("row"))
        .join(
            detections.dropDuplicates(["doc_id", "version"]),
            ["doc_id", "version"],
            "left",
        )
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _detect_spans(
    docs: DataFrame, seeds: DataFrame | None, config: BootstrapConfig
) -> DataFrame:
    scanned = checkpoint_to_parquet(_scan_documents(docs), "mentions")
    mentions = scanned.select("doc_id", "version", F.inline("mentions"))
    seed_hashes = mentions.where("is_seed").select("instance")
    if seeds is not None:
        seed_hashes = seed_hashes.union(
            seeds.where(F.isnotnull("value")).select(_instance_hash(F.col("value")))
        )
    edges = mentions.select(
        "instance", F.explode("contexts").alias("context")
    ).distinct()
    identifiers, count = _bootstrap_identifiers(
        checkpoint_to_parquet(edges, "contexts"), seed_hashes, config
    )

    learned = (
        join_lookup(mentions, identifiers, count, "instance", "doc_id", "inner")
        .groupBy("doc_id", "version")
        .agg(
            F.sort_array(F.collect_set(_encode_span(F.struct("start", "end")))).alias(
                "learned"
            )
        )
    )
    new_encoded_spans = F.array_except(
        F.coalesce("learned", F.array()), F.transform("rule_spans", _encode_span)
    )
    new_spans = F.transform(new_encoded_spans, _decode_learned_span).alias(
        "learned_spans"
    )
    return scanned.join(learned, ["doc_id", "version"], "left").select(
        "doc_id", "version", "rule_spans", new_spans
    )


def _encode_span(span: Column) -> Column:
    """Pack a span's start and length into a long. Spark's set functions hash numbers but compare structs pairwise."""
    return F.shiftleft(span.start.cast("long"), 32) + (span.end - span.start)


def _decode_learned_span(number: Column) -> Column:
    start = F.shiftright(number, 32).cast("int")
    length = (number % (1 << 32)).cast("int")
    return F.struct(
        F.lit(LEARNED_SPAN_KIND).alias("kind"),
        start.alias("start"),
        (start + length).alias("end"),
    )


def _bootstrap_identifiers(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, int]:
    """Alternately score contexts and candidates until convergence. Return the known identifiers and their count."""
    known = checkpoint_to_parquet(
        seeds.distinct().withColumn("confidence", F.lit(1.0)), "identifiers"
    )
    seed_count = count = confidence_sum = known.count()
    # Round so that the floating-point sum does not depend on task order.
    reliability = F.round(F.sum("confidence") / (F.count("*") + config.doubt), 9).alias(
        "reliability"
    )
    while True:
        contexts = (
            join_lookup(edges, known, count, "instance", "context", "left")
            .groupBy("context")
            .agg(reliability)
        )
        patterns = checkpoint_to_parquet(
            contexts.where(F.col("reliability") >= config.min_confidence), "patterns"
        )
        extracted = join_lookup(
            edges, patterns, patterns.count(), "context", "instance", "inner"
        )
        candidates = extracted.select(
            "instance", (F.col("reliability") * (1 - config.decay)).alias("confidence")
        )
        merged = (
            known.union(candidates)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        known = checkpoint_to_parquet(merged, "identifiers")
        prev_count = count
        prev_sum = confidence_sum
        count, confidence_sum = known.selectExpr(
            "count(*)", "nvl(sum(confidence), 0)"
        ).first()
        if (
            count == prev_count
            and confidence_sum - prev_sum
            <= _CONVERGENCE_TOLERANCE * (count - seed_count)
        ):
            return known, count


def _scan_documents(docs: DataFrame) -> DataFrame:
    """Extract each document's rule spans and candidate identifier mentions in a single pass over the texts."""
    # Every match contains a digit or an at sign. Most texts have neither, so this cheap prefilter skips them.
    texts = select_with_doc_id(
        docs,
        text_hash(),
        F.when(text_or_empty().rlike("[0-9@]"), text_or_empty()).otherwise(""),
    )
    text = F.col("text")

    def find_rule_spans(kind: str, rule: _DetectionRule) -> Column:
        def build_span(value: Column, end: Column, *_: Column) -> Column:
            return F.when(
                rule.accepts(value),
                F.struct(F.lit(kind).alias("kind"), *_span_bounds(value, end)),
            )

        return _map_regex_matches(text, rule.pattern, build_span)

    def build_mention(
        value: Column, end: Column, before: Column, after: Column
    ) -> Column:
        full_matches = (
            F.when(value.rlike(rf"\A{rule.pattern}\z"), rule.accepts(value))
            for rule in RULES.values()
        )
        is_seed = F.coalesce(reduce(or_, full_matches), F.lit(False)).alias("is_seed")
        mention = F.struct(
            *_span_bounds(value, end),
            _instance_hash(value),
            is_seed,
            _context_hashes(before, after),
        )
        return F.when(F.length(value) >= _MIN_IDENTIFIER_LENGTH, mention)

    return texts.toDF("doc_id", "version", "text").select(
        "doc_id",
        "version",
        F.concat(*(find_rule_spans(kind, rule) for kind, rule in RULES.items())).alias(
            "rule_spans"
        ),
        _map_regex_matches(text, _CANDIDATE, build_mention).alias("mentions"),
    )


def _span_bounds(value: Column, end: Column) -> tuple[Column, Column]:
    return (end - F.length(value)).alias("start"), end.alias("end")


def _instance_hash(value: Column) -> Column:
    return F.xxhash64(F.lower(value)).alias("instance")


def _context_hashes(before: Column, after: Column) -> Column:
    """Hash a mention's previous word, previous two words and next word, including punctuation."""
    left = F.right(before, F.lit(_CONTEXT_CHARACTERS))
    right = F.left(after, F.lit(_CONTEXT_CHARACTERS))
    sides = [
        (left, r"\pL+\PL*\z"),
        (left, r"\pL+\PL+\pL+\PL*\z"),
        (right, r"\A\PL*\pL+"),
    ]
    contexts = F.array(
        *(F.regexp_extract(F.lower(side), pattern, 0) for side, pattern in sides)
    )
    hashes = F.transform(
        contexts,
        lambda context, i: F.when(
            context != "", F.xxhash64(i, F.split(context, r"\s+"))
        ),
    )
    return F.array_compact(hashes).alias("contexts")


def _map_regex_matches(
    text: Column,
    pattern: str,
    map_fn: Callable[[Column, Column, Column, Column], Column],
) -> Column:
    """Apply `map_fn(match, end, gap_before, gap_after)` to every regex match and return the non-null results.

    Spark does not return the offsets of all matches, so they are computed from prefix sums of match and gap lengths.
    """

    def map_with_offsets(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            _prefix_sums(lengths),
            lambda ends: F.transform(
                matches, lambda value, i: map_fn(value, ends[i], gaps[i], gaps[i + 1])
            ),
        )

    def map_with_gaps(matches: Column) -> Column:
        return let(
            F.when(F.size(matches) > 0, F.split(text, pattern)),
            lambda gaps: map_with_offsets(matches, gaps),
        )

    return F.array_compact(
        let(F.regexp_extract_all(text, F.lit(pattern), 0), map_with_gaps)
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums, using small blocks because appending to or slicing an array copies all of it."""

    def scan(values: Column, start: Column) -> Column:
        return F.aggregate(
            values,
            F.array(start),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        return let(
            scan(totals, F.lit(0)),
            lambda starts: F.transform(
                blocks,
                lambda block, i: F.slice(
                    scan(block, starts[i]), 2, _PREFIX_SUM_BLOCK_SIZE
                ),
            ),
        )

    def split_into_blocks(values: Column) -> Column:
        def get_block(start: Column) -> Column:
            indices = F.sequence(
                start, F.least(start + _PREFIX_SUM_BLOCK_SIZE - 1, F.size(values))
            )
            return F.array_compact(F.transform(indices, lambda i: F.get(values, i)))

        return F.transform(
            F.sequence(F.lit(0), F.size(values), F.lit(_PREFIX_SUM_BLOCK_SIZE)),
            get_block,
        )

    return F.flatten(let(let(numbers, split_into_blocks), scan_blocks))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, merging overlapping or adjacent spans.

    Starts and ends are sorted independently, so a gap between spans occurs only where a start exceeds the previous
    end. Segments are sliced from UTF-32 bytes, whose fixed width avoids scanning the text to find an offset.
    """

    def rebuild_text(inputs: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(inputs.ends, i - 1), F.lit(0))
            gap_bytes = F.substr(
                inputs.characters, 4 * prev_end + 1, 4 * (span.start - prev_end)
            )
            gap_text = F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")
            return F.when(
                (i == 0) | (span.start > prev_end),
                F.format_string("%s[%s]", gap_text, F.upper(span.kind)),
            )

        redacted = F.array_join(F.transform(inputs.starts, build_segment), "")
        return F.concat(redacted, F.substr(text, F.element_at(inputs.ends, -1) + 1))

    by_start = F.transform(
        spans,
        lambda span, i: F.struct(span.start.alias("start"), i, span.kind.alias("kind")),
    )
    starts = F.sort_array(by_start)
    ends = F.sort_array(spans["end"])
    utf32_bytes = F.encode(text, "UTF-32")
    return let(
        F.struct(
            starts.alias("starts"), ends.alias("ends"), utf32_bytes.alias("characters")
        ),
        rebuild_text,
    )

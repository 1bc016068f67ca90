"""Quality rules with cutoffs calibrated to bound the false rejection rate. Everything runs in Spark SQL.

A quarter of the labelled texts is used to fit an initial cutoff for each rule. The rest is a holdout set, on which
each stratum tests increasingly strict versions of the cutoffs with an exact binomial test and picks the strictest
that passes. Fixed-sequence testing of nested cutoffs needs no correction; a Bonferroni correction applies across
strata.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddspend.llm.frames import (
    join_lookup,
    let,
    select_with_doc_id,
    text_hash,
    text_or_empty,
)
from oddspend.sources.scratch import checkpoint_to_parquet

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule is a (numerator, denominator) pair of signals and rejects documents whose ratio is too high.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

_WORD = r"[^\x20\x09-\x0D]+"

# The number of histogram bins for ratios, and the multiplier applied to the cutoffs at each relaxation step.
_LEVELS = 200
_RELAXATION_FACTOR = 1.05


@dataclass(frozen=True)
class FalseRejectionBound:
    """With probability `confidence`, the cutoffs reject at most `false_rejection` of every stratum's good documents."""

    false_rejection: float = 0.05
    confidence: float = 0.95


def text_signals(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Compute quality signals over each document's full text, splitting words on ASCII whitespace.

    `n_words` and `word_chars` count words and their code points; `n_symbols` any of `#*$%&|<>`; `n_capitals` uppercase
    letters; `n_lines` non-blank lines, and `n_dup_lines` those that duplicate an earlier line; `n_repeat_words` the
    words covered by a trigram that occurs more than once. All are 0 for null or empty text.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))

    def compute_word_stats(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            F.when(F.size(words) > 3, _count_repeated_trigram_words(words))
            .otherwise(0)
            .cast("long")
            .alias("n_repeat_words"),
        )

    def compute_line_stats(text_lines: Column) -> Column:
        n_duplicates = F.size(text_lines) - F.size(F.array_distinct(text_lines))
        return F.struct(
            F.size(text_lines).cast("long").alias("n_lines"),
            n_duplicates.cast("long").alias("n_dup_lines"),
        )

    signals = select_with_doc_id(
        docs,
        let(F.regexp_extract_all(text, F.lit(_WORD), 0), compute_word_stats).alias(
            "words"
        ),
        let(lines, compute_line_stats).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        *extra_cols,
    )
    return signals.select("*", "words.*", "lines.*").drop("words", "lines")


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str,
    bound: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Return each document's `text_signals`, its `base_failed` and `kept` flags, and its stratum's `cutoffs`.

    A document fails the base rules if it has fewer than 50 words (including null or empty text) or if over half of
    its words are in repeated trigrams. Otherwise it is kept unless a ratio exceeds its cutoff; `broken_rules` lists
    the violated rules.

    `labels` has a `doc_id` and a boolean `good`. Null labels are ignored. Identical texts within a stratum are
    deduplicated into one example, which is good if any of its labels is. Null is treated as its own stratum. A stratum
    with too few labels to establish `bound` gets null cutoffs and only the base rules. Duplicate rows each get a
    result. Rows with a null doc_id and any extra columns are ignored.
    """
    signals = text_signals(docs, text_hash(), F.xxhash64(stratum).alias("stratum"))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    signals = checkpoint_to_parquet(
        signals.withColumn(
            "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
        ),
        "signals",
    )

    doc_labels = (
        labels.where(F.isnotnull("good"))
        .groupBy("doc_id")
        .agg(F.max("good").alias("good"))
    )
    examples = (
        signals.where("NOT base_failed")
        .join(doc_labels, "doc_id")
        .groupBy(
            "stratum",
            "version",
            *sorted({signal for pair in RULES.values() for signal in pair}),
        )
        .agg(F.max("good").alias("good"))
    )
    examples = checkpoint_to_parquet(examples, "examples")
    is_train = F.pmod("version", F.lit(4)) == 0
    initial_cutoffs = _propose_cutoffs(examples.where(is_train))
    holdout = examples.where(~is_train & F.col("good")).select(
        "stratum", _required_relaxation_steps(initial_cutoffs).alias("steps")
    )
    relaxations, n_strata = _calibrate_cutoffs(holdout, bound)

    factor = F.pow(F.lit(_RELAXATION_FACTOR), "steps")
    rule_names = F.array(*map(F.lit, initial_cutoffs)).cast("array<string>")
    cutoffs = F.array(*(factor * cutoff for cutoff in initial_cutoffs.values())).cast(
        "array<double>"
    )
    violations = (
        F.when(_required_relaxation_steps({rule: cutoff}) > F.col("steps"), rule)
        for rule, cutoff in initial_cutoffs.items()
    )
    return (
        join_lookup(signals, relaxations, n_strata, "stratum", "doc_id", "left")
        .withColumn(
            "cutoffs",
            F.when(F.isnotnull("steps"), F.map_from_arrays(rule_names, cutoffs)),
        )
        .withColumn(
            "broken_rules", F.array_compact(F.array(*violations).cast("array<string>"))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .drop("stratum", "version", "steps")
    )


def allowed_failures(trials: DataFrame, rate: float, alpha: float) -> DataFrame:
    """For each trial count `n`, return the maximum failures `allowed` by an exact test that the true rate is below `rate`.

    This is the largest k with P(Binomial(n, rate) <= k) <= alpha. Any n too small even for k = 0 is omitted.
    """
    n, k = F.col("n"), F.col("k")
    # The probability mass farther than this from the mean is negligible at double precision.
    radius = 15 * F.sqrt(n * rate * (1 - rate)) + 40
    outcomes = F.sequence(
        F.greatest(F.floor(n * rate - radius), F.lit(0)),
        F.least(F.ceil(n * rate + radius), n),
    )
    log_ratio = F.when(k > 0, F.log((n - k + 1) / k * rate / (1 - rate))).otherwise(0.0)
    partition_window = Window.partitionBy("n")
    cumulative_window = partition_window.orderBy("k")
    return (
        trials.select("n")
        .distinct()
        .withColumn("k", F.explode(outcomes))
        .withColumn("log_weight", F.sum(log_ratio).over(cumulative_window))
        .withColumn(
            "weight",
            F.exp(F.col("log_weight") - F.max("log_weight").over(partition_window)),
        )
        .withColumn(
            "p_value",
            F.sum("weight").over(cumulative_window)
            / F.sum("weight").over(partition_window),
        )
        .where(F.col("p_value") <= alpha)
        .groupBy("n")
        .agg(F.max("k").alias("allowed"))
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the distinct word positions covered by repeated trigrams, sorting to make duplicates adjacent."""
    count = F.size(words) - 2
    shifted = [F.slice(words, start, count) for start in (1, 2, 3)]
    trigrams = F.arrays_zip(*shifted, F.sequence(F.lit(1), count)).cast(
        "array<struct<a:string,b:string,c:string,at:int>>"
    )

    def get_duplicate_positions(left: Column, right: Column) -> Column:
        positions = F.array(
            *(trigram.at + offset for trigram in (left, right) for offset in range(3))
        )
        return F.when(
            (left.c == right.c) & (left.b == right.b) & (left.a == right.a), positions
        )

    pairs = let(
        F.sort_array(trigrams),
        lambda ordered: F.zip_with(
            ordered, F.slice(ordered, 2, count), get_duplicate_positions
        ),
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(pairs))))


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _propose_cutoffs(examples: DataFrame) -> dict[str, float]:
    """Return the cutoff for each rule that maximises bad texts rejected minus good texts rejected.

    Each cutoff lies midway between adjacent non-empty bins. Rules without a positive gain are omitted.
    """
    levels = F.create_map(
        *(
            col
            for rule in RULES
            for col in (F.lit(rule), F.ceil(_rule_ratio(rule) * _LEVELS))
        )
    )
    level_window = Window.partitionBy("rule").orderBy("level")
    best_cutoffs = (
        examples.select(
            F.explode(levels).alias("rule", "level"),
            F.when(F.col("good"), -1).otherwise(1).alias("merit"),
        )
        .groupBy("rule", "level")
        .agg(F.sum("merit").alias("merit"))
        .withColumn(
            "gain",
            F.sum("merit").over(level_window.rowsBetween(1, Window.unboundedFollowing)),
        )
        .withColumn(
            "cutoff",
            (F.col("level") + F.lead("level").over(level_window) - 0.5) / (2 * _LEVELS),
        )
        .where("gain > 0")
        .groupBy("rule")
        .agg(F.max(F.struct("gain", "cutoff"))["cutoff"])
    )
    return dict(sorted(best_cutoffs.collect()))


def _required_relaxation_steps(cutoffs: dict[str, float]) -> Column:
    """Return the number of relaxation steps needed for a document to pass all cutoffs."""
    required_factor = F.array_max(
        F.array(
            F.lit(1.0),
            *(_rule_ratio(rule) / cutoff for rule, cutoff in cutoffs.items()),
        )
    )
    return F.ceil(F.log(required_factor) / math.log(_RELAXATION_FACTOR))


def _calibrate_cutoffs(
    holdout: DataFrame, bound: FalseRejectionBound
) -> tuple[DataFrame, int]:
    """Return the minimum relaxation `steps` that satisfy `bound` per stratum, and the number of strata tested."""
    steps_window = Window.partitionBy("stratum").orderBy(F.desc("steps"))
    counts = (
        holdout.groupBy("stratum", "steps")
        .count()
        .withColumn("at_least", F.sum("count").over(steps_window))
        .withColumn("n", F.sum("count").over(Window.partitionBy("stratum")))
    )
    counts = checkpoint_to_parquet(counts, "holdout")
    n_strata = counts.where("at_least = n").count()
    failure_limits = allowed_failures(
        counts, bound.false_rejection, (1 - bound.confidence) / max(n_strata, 1)
    )
    over_limit = counts.join(failure_limits, "n").where("at_least > allowed")
    return over_limit.groupBy("stratum").agg(F.max("steps").alias("steps")), n_strata

"""An exact Jaccard similarity self-join on word shingles, using a token-group matrix.

A set's overlap with any member of a group is at most its overlap with the group's union. This upper bound prunes
candidates at two levels, with no false negatives:

1. The coarsest group is the rest of the corpus. A document with too many shingles that occur nowhere else is pruned.
2. The remaining sets are deduplicated, and similar sets are clustered into groups of bounded size. The matrix records
   which shingles are in each group's union. Probing it with each member's rarest shingles gives the candidate
   groups, whose members are compared only if the bound allows a link.

Individual links are never emitted. Each compared pair of groups yields a spanning forest and a link count per member.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.llm.components import connected_components
from oddspend.llm.frames import select_with_doc_id, text_hash, text_or_empty
from oddspend.llm.shingle_groups import (
    Group,
    GroupMember,
    group_similar_members,
    select_prefix_shingles,
    shingle_sets,
    summarise_links,
)
from oddspend.llm.words import (
    SLICE_BYTES,
    materialise_text_results,
    lengths_to_offsets,
    slice_text_batches,
)
from oddspend.operators.grouped import Batches
from oddspend.operators.shards import Shards, salted_join
from oddspend.sources.scratch import checkpoint_to_parquet

# Bottom-k sketch size. Similar sets share most of their smallest hashes, so sorting by the sketch co-locates them.
_SKETCH_SIZE = 8

# A group that appears in more pairs than this is replicated across several tasks.
_PAIRS_PER_TASK = 1024

_GROUP_SCHEMA = "struct<doc_ids array<long>, copies array<long>, sizes array<long>, union array<long>, entries array<int>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their sets of `width`-word shingles have a Jaccard similarity of `percent` or more.

    A group has at most `group_members` sets and, unless it is a single set, at most `group_shingles` shingles. These
    limits bound memory use per task and never change the result.
    """

    width: int = 5
    percent: int = 75
    group_members: int = 512
    group_shingles: int = 1 << 18

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive, and the percent from 1 to 100"
            )


def near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (its component's smallest doc_id) and `n_links`.

    Words are split on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit hash. A text shorter
    than the shingle width is a single shingle. A null text or one with no words has no shingles and no links. Rows
    that share a doc_id are treated as one document, whose text is chosen deterministically. Rows without a doc_id are
    dropped and other columns are ignored.

    Counting links requires evaluating every pair of distinct near-duplicates, however large their cluster. With
    `count_links=False`, groups already known to be connected are not compared, and the components are the same.
    """
    return _assign_components(docs, config, count_links).drop("version")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component of `near_duplicates`, the one with the smallest doc_id, with all its columns."""
    components = _assign_components(docs, config, count_links=False)
    return (
        select_with_doc_id(docs, text_hash(), F.struct("*").alias("row"))
        .join(
            components.where("doc_id = component_id"),
            ["doc_id", "version"],
            "left_semi",
        )
        .dropDuplicates(["doc_id", "version"])
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    texts = select_with_doc_id(docs, text_hash(), text_or_empty().alias("text"))
    profiles = materialise_text_results(
        _build_shingle_profiles(texts, config.width, config.percent), "shingle-profiles"
    )
    representative = F.min_by(F.struct("doc_id", "version", "sketch"), "doc_id").alias(
        "first"
    )
    distinct_sets = (
        profiles.where("may_link")
        .groupBy("digest")
        .agg(representative, F.count("*").alias("copies"))
    )
    distinct_sets = checkpoint_to_parquet(
        distinct_sets.select("digest", "first.*", "copies"), "shingle-sets"
    )

    members = checkpoint_to_parquet(_build_members(texts, distinct_sets), "members")
    members = (
        members.withColumn("family", F.lit(None).cast("long"))
        if count_links
        else _with_precluster_ids(members, config)
    )
    groups = materialise_text_results(_group_members(members, config), "shingle-groups")
    link_summaries = materialise_text_results(
        _open_groups(
            groups, _find_candidate_group_pairs(groups, config.percent), config.percent
        ),
        "links",
    )

    edges = link_summaries.select("doc_id", "root").union(
        members.select("doc_id", "family").dropna()
    )
    components = (
        distinct_sets.join(
            connected_components(edges, "doc_id", "root").toDF("doc_id", "parent"),
            "doc_id",
            "left",
        )
        .join(
            link_summaries.groupBy("doc_id").agg(F.sum("links").alias("links")),
            "doc_id",
            "left",
        )
        .selectExpr(
            "digest",
            "coalesce(parent, doc_id) AS component",
            "coalesce(links, 0) + copies - 1 AS links",
        )
    )
    doc_components = salted_join(
        profiles.select("doc_id", "version", "n_shingles", "digest"),
        components,
        ["digest"],
        "left",
    )
    n_links = ["coalesce(links, 0) AS n_links"] if count_links else []
    return doc_components.selectExpr(
        "doc_id",
        "version",
        "n_shingles",
        "nvl(component, doc_id) AS component_id",
        *n_links,
    )


def _shingle_batches(
    batches: Batches, width: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in slice_text_batches(batches, SLICE_BYTES):
        yield batch, list(shingle_sets(batch["text"], width))


def _build_shingle_profiles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the size, digest and sketch of each document's shingle set, and whether it `may_link` to another."""

    def compute_profiles(batches: Batches) -> Batches:
        for batch, sets in _shingle_batches(batches, width):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        blake2b(shingles.tobytes(), digest_size=16).digest()
                        for shingles in sets
                    ],
                    "sketch": _to_list_array(
                        [shingles[:_SKETCH_SIZE] for shingles in sets]
                    ),
                }
            )

    profile = F.max_by(
        F.struct("version", "n_shingles", "digest", "sketch"), "version"
    ).alias("profile")
    max_overlap = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    # Never prune a duplicated doc_id: its singleton shingles may come from a text that was not selected.
    may_link = (F.col("rows") > 1) | (
        100 * max_overlap >= percent * F.col("n_shingles")
    )
    return (
        texts.mapInArrow(
            compute_profiles,
            "doc_id long, version long, n_shingles long, digest binary, sketch array<long>",
        )
        .groupBy("doc_id")
        .agg(profile, F.count("*").alias("rows"))
        .select("doc_id", "profile.*", "rows")
        .join(_count_singleton_shingles(texts, width, percent), "doc_id", "left")
        .withColumn("may_link", (F.col("n_shingles") > 0) & may_link)
        .drop("rows", "private")
    )


def _count_singleton_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return `private`, a lower bound on the number of each document's shingles that occur in no other document.

    To prove that over a quarter are singletons (for a 75% threshold), it is enough to sample a somewhat larger
    fraction of the hash range, which avoids most of the shuffle. Documents that cannot be pruned this way fall
    through to the exact search.
    """
    sample_fraction = min(1.6 * (100 - percent) / 100, 0.999)
    hash_cutoff = int((2 * sample_fraction - 1) * 2**63)

    def sample_shingles(batches: Batches) -> Batches:
        for batch, sets in _shingle_batches(batches, width):
            sampled = [
                shingles[: shingles.searchsorted(hash_cutoff)] for shingles in sets
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": _to_list_array(sampled)}
            )

    return (
        texts.select("doc_id", "text")
        .mapInArrow(sample_shingles, "doc_id long, shingles array<long>")
        .select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )


def _build_members(texts: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Join each set to its text and add `place`, a sort key of its shared sketch hashes, to co-locate similar sets."""
    hashes = distinct_sets.select("doc_id", F.explode("sketch").alias("hash"))
    shared_hashes = salted_join(
        hashes, hashes.groupBy("hash").count().where("count > 1"), ["hash"], "left_semi"
    )
    sort_key = F.sort_array(F.collect_list("hash")).alias("place")
    sort_keys = shared_hashes.groupBy("doc_id").agg(
        sort_key, F.min("hash").alias("kin_hash")
    )
    keyed_sets = distinct_sets.select("doc_id", "version", "copies").join(
        sort_keys, "doc_id", "left"
    )
    return texts.join(keyed_sets, ["doc_id", "version"]).dropDuplicates(
        ["doc_id", "version"]
    )


def _with_precluster_ids(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add `family`, a precluster ID (a doc_id), to sets that a cheap pass finds in a component larger than a group.

    Sets are bucketed by their smallest shared hash. Buckets larger than a group are split into groups, and each is
    compared only with the largest group in its bucket. Sets that this pass misses keep a null `family` and are
    handled by the token-group matrix.
    """
    frequent_hashes = (
        members.groupBy("kin_hash").count().where(F.col("count") > config.group_members)
    )
    candidates = salted_join(
        members, frequent_hashes, ["kin_hash"], "left_semi"
    ).withColumn("family", F.col("kin_hash"))
    groups = materialise_text_results(
        _group_members(candidates, config), "shingle-groups"
    )
    largest_groups = groups.groupBy("family").agg(
        F.max_by("group_id", F.size("group.doc_ids")).alias("query_id")
    )
    pairs = salted_join(
        groups.select("family", "group_id"), largest_groups, ["family"]
    ).drop("family")
    link_summaries = materialise_text_results(
        _open_groups(groups.withColumn("family", F.lit(None)), pairs, config.percent),
        "links",
    )

    components = connected_components(link_summaries, "doc_id", "root").toDF(
        "doc_id", "family"
    )
    large_components = (
        components.groupBy("family")
        .count()
        .where(F.col("count") >= config.group_members)
    )
    roots = large_components.selectExpr("family AS doc_id", "family")
    return members.join(
        salted_join(components, large_components, ["family"], "left_semi").union(roots),
        "doc_id",
        "left",
    )


def _group_members(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Group similar members together. Range partitioning on a total order avoids skew even for a huge precluster."""

    def build_groups(batches: Batches) -> Batches:
        sorted_members = (
            GroupMember(shingles=shingles, **fields)
            for batch, sets in _shingle_batches(batches, config.width)
            for fields, shingles in zip(batch.drop_columns("text").to_pylist(), sets)
        )
        for group_batch in _batch_groups(
            group_similar_members(
                sorted_members, config.group_members, config.group_shingles
            ),
            config.group_shingles,
        ):
            packed = pa.StructArray.from_arrays(
                [_to_list_array(field) for field in zip(*map(Group.of, group_batch))],
                Group._fields,
            )
            group_ids = [group[0].doc_id for group in group_batch]
            precluster_ids = [group[0].family for group in group_batch]
            yield pa.record_batch(
                {
                    "group_id": group_ids,
                    "family": pa.array(precluster_ids, pa.int64()),
                    "group": packed,
                }
            )

    sort_cols = ["family", "place", "doc_id"]
    return (
        members.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "copies", "family", "text")
        .mapInArrow(build_groups, f"group_id long, family long, group {_GROUP_SCHEMA}")
    )


def _find_candidate_group_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs with `query_id` < `group_id`, by prefix filtering on each member's rarest shingles."""
    matrix = groups.select(
        "group_id", F.posexplode("group.union").alias("place", "shingle")
    )
    frequencies = matrix.groupBy("shingle").count().where("count > 1")
    shared_shingles = (
        salted_join(matrix, frequencies, ["shingle"])
        .groupBy("group_id")
        .agg(F.collect_list(F.struct("place", "count")).alias("shared"))
        .select("group_id", "shared.place", "shared.count")
    )

    def select_probes(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            larger, smaller = [], []
            for group, positions, counts in zip(
                _unpack_groups(batch["group"]),
                _to_numpy_arrays(batch["place"]),
                _to_numpy_arrays(batch["count"]),
            ):
                frequency = np.ones(len(group.union), np.int64)
                frequency[positions] = counts
                larger_mask, smaller_mask = select_prefix_shingles(
                    group, frequency, percent
                )
                larger.append(group.union[larger_mask & (frequency > 1)])
                smaller.append(group.union[smaller_mask & (frequency > 1)])
            id_cols = {name: batch[name] for name in ("group_id", "family")}
            yield pa.record_batch(
                {
                    **id_cols,
                    "larger": _to_list_array(larger),
                    "smaller": _to_list_array(smaller),
                }
            )

    probes = groups.join(shared_shingles, "group_id").withColumn(
        "family", F.coalesce("family", "group_id")
    )
    probes = probes.mapInArrow(
        select_probes,
        "group_id long, family long, larger array<long>, smaller array<long>",
    )
    probes = materialise_text_results(probes.where(F.size("larger") > 0), "probes")
    larger = probes.selectExpr(
        "group_id AS one", "family AS own_family", "explode(larger) AS shingle"
    )
    smaller = probes.selectExpr(
        "group_id AS other", "family", "explode(smaller) AS shingle"
    )
    # Join to preclusters before groups, so that pairs within a precluster are never generated.
    precluster_matches = salted_join(
        larger, smaller.drop("other").distinct(), ["shingle"]
    ).where("family <> own_family")
    return (
        precluster_matches.join(smaller, ["shingle", "family"])
        .select(
            F.least("one", "other").alias("query_id"),
            F.greatest("one", "other").alias("group_id"),
        )
        .distinct()
    )


def _open_groups(groups: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Run `summarise_links` on each pair of groups, and within each group that is not part of a precluster."""

    def compare_groups(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            group_pairs = zip(
                _unpack_groups(batch["queries"]), _unpack_groups(batch["group"])
            )
            summaries = np.concatenate(
                [
                    summarise_links(queries, group, percent)
                    for queries, group in group_pairs
                ]
            )
            yield pa.record_batch(list(summaries.T), ["doc_id", "root", "links"])

    self_pairs = groups.where("family IS NULL AND size(group.doc_ids) > 1").select(
        F.col("group").alias("queries"), "group"
    )
    cross_pairs = pairs = checkpoint_to_parquet(pairs, "pairs")
    for join_key, side in (("query_id", "queries"), ("group_id", "group")):
        # Force a sort-merge join: Spark decides whether to broadcast from the compressed file size, and groups of
        # near-duplicates are far larger in memory.
        group_data = (
            groups.select("group_id", "group").toDF(join_key, side).hint("merge")
        )
        cross_pairs = Shards(pairs, [join_key], _PAIRS_PER_TASK).join(
            cross_pairs, group_data
        )
    return self_pairs.union(cross_pairs.select("queries", "group")).mapInArrow(
        compare_groups, "doc_id long, root long, links long"
    )


def _batch_groups(
    groups: Iterable[list[GroupMember]], max_shingles: int
) -> Iterator[list[list[GroupMember]]]:
    batch, num_shingles = [], 0
    for group in groups:
        batch.append(group)
        num_shingles += sum(len(member.shingles) for member in group)
        if num_shingles >= max_shingles:
            yield batch
            batch, num_shingles = [], 0
    if batch:
        yield batch


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate(arrays))


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    offsets = lists.offsets.to_numpy().tolist()
    values = lists.values.to_numpy()
    return [values[start:stop] for start, stop in zip(offsets, offsets[1:])]


def _unpack_groups(groups: pa.StructArray) -> Iterator[Group]:
    return map(Group, *(_to_numpy_arrays(groups.field(name)) for name in Group._fields))

r"""Convert conversations to token ids and loss masks for supervised fine-tuning.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][ANSWER]Hi!</s>[ROLE]tool[TEXT]42[/ROLE]

Each text is tokenized separately, and markers are inserted as reserved ids after the end of the vocabulary, so no
token spans two turns and no text can produce a marker. Literal marker strings in a text are also escaped with a
backslash, as in `<\/s>`, to keep the decoded form unambiguous.
"""

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from oddspend.llm.frames import text_or_empty
from oddspend.llm.tokens import ENCODING_BYTES, Encoder
from oddspend.llm.words import lengths_to_offsets, slices_by_size
from oddspend.operators.grouped import Batches
from oddspend.operators.incremental import split_by_key
from oddspend.operators.ordering import add_running_total
from oddspend.sources.scratch import checkpoint_to_parquet

# Ordered by reserved token id.
MARKERS = (
    "<s>",
    "</s>",
    "[SYS]",
    "[/SYS]",
    "[INST]",
    "[/INST]",
    "[ANSWER]",
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
)

# Opening and closing markers for the standard roles. Custom roles include the role name as text.
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_CUSTOM_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

# Lookahead for the rest of a marker after its first character, skipping any backslashes.
_MARKER_TAIL = (
    r"(?=\\*+(?:" + "|".join(re.escape(marker[1:]) for marker in MARKERS) + "))"
)

_DECODE_BATCH_TOKENS = 1 << 19

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_TURN_TYPE = pa.struct(
    {"start": pa.int64()}
    | dict.fromkeys(["role", "text", "loss_text", "formatted"], pa.string())
)
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: Column) -> Column:
    """Add a backslash to every marker string, even if already escaped, so that `unescape` round-trips any text."""
    return F.regexp_replace(text, rf"([<\[]){_MARKER_TAIL}", r"$1\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by `escape`."""
    return F.regexp_replace(text, rf"([<\[])\\{_MARKER_TAIL}", "$1")


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    train_on_eos: bool = True,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Assemble rows of `conv_id`, `turn`, `role` and `text` into `input_ids` and a `loss_mask` of the same length.

    The mask covers assistant texts and, with `train_on_eos`, the `</s>` after each. A conversation of up to
    `part_chars` characters yields one row with `part` 0 and `is_whole` set. Longer ones start a new part at the first
    turn past each multiple of `part_chars`, so no conversation has to fit in a single task. Texts round-trip exactly
    if the tokenizer is lossless.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are kept. A null role
    or text is treated as empty. Rows with a null conv_id are dropped, and extra columns are ignored.
    """
    encoder = Encoder(tokenizer_path)

    def encode_batches(batches: Batches) -> Batches:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slices_by_size(batch["chars"], ENCODING_BYTES)
        ):
            ids, offsets = _encode_parts(
                encoder, chunk["turns"], chunk["part"].to_numpy() == 0
            )
            mask = _loss_mask(ids - encoder.vocabulary_size, train_on_eos)
            arrays = [
                pa.ListArray.from_arrays(offsets.astype(np.int32), values)
                for values in (ids, mask)
            ]
            yield pa.record_batch(
                [*chunk.columns[:2], *arrays],
                ["conv_id", "part", "input_ids", "loss_mask"],
            )

    def escape_turn(turn: Column) -> Column:
        return F.struct(
            escape(turn.role).alias("role"), escape(turn.text).alias("text")
        )

    def format_parts(df: DataFrame, is_whole: bool) -> DataFrame:
        sorted_turns = F.transform(
            F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS))), escape_turn
        )
        return (
            df.groupBy("conv_id", "part")
            .agg(sorted_turns.alias("turns"), F.sum("chars").alias("chars"))
            .mapInArrow(
                encode_batches,
                "conv_id long, part long, input_ids array<int>, loss_mask array<boolean>",
            )
            .withColumn("is_whole", F.lit(is_whole))
        )

    # `is_whole` is a literal in each branch of the union, so filtering on it prunes the other branch.
    short, long = _split_conversations(turns, part_chars)
    return (
        format_parts(short, True)
        if long is None
        else format_parts(short, True).union(format_parts(long, False))
    )


def read_turns(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode formatted conversations into one row per turn.

    Each row has `conv_id`, `part`, `start` (the token offset within the part), `role`, `text`, `loss_text` (the text
    covered by the loss mask, excluding markers) and `formatted` (the turn with markers and escapes).
    """
    return _decode_parts(formatted, Encoder(tokenizer_path)).select(
        "conv_id", "part", F.inline("turns")
    )


def conversation_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the `read_turns` output, for auditing a dataset.

    `turns_sha256` covers each turn's role and text, each followed by a newline, and `loss_sha256` the concatenated
    loss texts. Unsplit conversations are hashed without a shuffle. Hashing is sequential, so the parts of a split
    conversation are streamed through a single task, which never holds them all in memory.
    """
    encoder = Encoder(tokenizer_path)

    def hash_conversation(conv_id: int, parts: Iterator[dict]) -> dict:
        transcript_hash = sha256()
        loss_hash = sha256()
        counts = Counter()
        for part in parts:
            transcript_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss_text"].encode())
            counts.update(
                {
                    name: part[name]
                    for name in ("n_turns", "loss_chars", "formatted_chars")
                }
            )
        return {
            "conv_id": conv_id,
            "n_turns": counts["n_turns"],
            "turns_sha256": transcript_hash.hexdigest(),
            "loss_chars": counts["loss_chars"],
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": counts["formatted_chars"],
        }

    def hash_batches(batches: Batches) -> Batches:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        for conversation in groupby(parts, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist([hash_conversation(*conversation)])

    whole, split = (
        _build_transcripts(formatted.where(cond), encoder)
        for cond in ("is_whole", "NOT is_whole")
    )
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    ).union(
        split.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(hash_batches, _DIGEST_SCHEMA)
    )


def _split_conversations(
    turns: DataFrame, part_chars: int
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each turn a `part`, and return the turns of regular and oversized conversations separately.

    Only oversized conversations need a distributed sort. The second result is None if there are none.
    """
    turns = (
        turns.where(F.isnotnull("conv_id"))
        .select(
            F.col("conv_id").cast("long"),
            F.isnull("turn"),
            "turn",
            F.coalesce("role", F.lit("")),
            text_or_empty(),
        )
        .toDF("conv_id", *_TURN_SORT_COLUMNS)
        .withColumns(
            {
                "chars": F.length("role") + F.length("text") + 1,
                "part": F.lit(0).cast("long"),
            }
        )
    )
    sizes = turns.groupBy("conv_id").agg(F.sum("chars").alias("total"))
    oversized = checkpoint_to_parquet(
        sizes.where(F.col("total") > part_chars).drop("total"), "long-conversations"
    )
    if oversized.isEmpty():
        return turns, None
    long, short = split_by_key(turns, oversized, "conv_id")
    long = add_running_total(long, ["conv_id"], _TURN_SORT_COLUMNS, "chars")
    return short, long.withColumn("part", F.expr(f"before div {part_chars:d}"))


def _decode_parts(formatted: DataFrame, encoder: Encoder) -> DataFrame:
    """Decode each part into an array of unescaped `turns`."""

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in (
                batch[rows]
                for rows in slices_by_size(
                    batch["input_ids"].value_lengths(), _DECODE_BATCH_TOKENS
                )
            ):
                parts = zip(
                    *(
                        chunk[name].to_numpy(zero_copy_only=False)
                        for name in ("input_ids", "loss_mask")
                    )
                )
                turns = pa.array(
                    [list(_decode_turns(encoder, ids, mask)) for ids, mask in parts],
                    pa.list_(_TURN_TYPE),
                )
                yield chunk.select(["conv_id", "part"]).append_column("turns", turns)

    def unescape_turn(turn: Column) -> Column:
        texts = (
            unescape(turn[name]).alias(name) for name in ("role", "text", "loss_text")
        )
        return F.struct(
            turn.start.alias("start"), *texts, turn.formatted.alias("formatted")
        )

    return (
        formatted.select("conv_id", "part", "input_ids", "loss_mask")
        .mapInArrow(
            decode_batches,
            f"conv_id long, part long, turns array<{from_arrow_type(_TURN_TYPE).simpleString()}>",
        )
        .withColumn("turns", F.transform("turns", unescape_turn))
    )


def _build_transcripts(formatted: DataFrame, encoder: Encoder) -> DataFrame:
    """Return each part's counts, plus the transcript and loss text that `conversation_digests` hashes."""
    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )

    def count_chars(field: str) -> Column:
        return F.aggregate(
            "turns",
            F.lit(0).cast("long"),
            lambda total, turn: total + F.length(turn[field]),
        )

    return _decode_parts(formatted, encoder).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(turn_texts, "").alias("transcript"),
        F.array_join("turns.loss_text", "").alias("loss_text"),
        count_chars("loss_text").alias("loss_chars"),
        count_chars("formatted").alias("formatted_chars"),
    )


def _encode_parts(
    encoder: Encoder, parts: pa.ListArray, is_first_part: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode lists of turns, returning a flat array of token ids and each list's offsets into it.

    A turn has up to four markers and two segments: the role name (empty for standard roles) and the text.
    """
    roles, texts = parts.flatten().flatten()
    role_idx = pc.index_in(roles, pa.array(list(_ROLE_DELIMITERS)))
    turn_idx = np.arange(len(roles))[:, None]
    segments = pa.concat_arrays(
        [pc.if_else(role_idx.is_null(), roles, ""), texts]
    ).take((turn_idx + [0, len(roles)]).ravel())
    ids, segment_offsets = encoder.encode(segments)

    layouts = [
        (None, opening, None, closing) for opening, closing in _ROLE_DELIMITERS.values()
    ] + [(None, *_CUSTOM_ROLE_MARKERS)]
    marker_table = np.array(
        [
            [MARKERS.index(marker) if marker else -1 for marker in layout]
            for layout in layouts
        ]
    )
    markers = marker_table[role_idx.fill_null(-1).to_numpy()]
    part_offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    markers[part_offsets[:-1][is_first_part], 0] = MARKERS.index("<s>")
    positions = segment_offsets[2 * turn_idx + [0, 0, 1, 2]]
    has_marker = markers >= 0
    input_ids = np.insert(
        ids.astype(np.int32),
        positions[has_marker],
        markers[has_marker] + encoder.vocabulary_size,
    )
    return (
        input_ids,
        (segment_offsets[::2] + lengths_to_offsets(has_marker.sum(axis=1)))[
            part_offsets
        ],
    )


def _loss_mask(marker_indices: np.ndarray, train_on_eos: bool) -> np.ndarray:
    """Build the loss mask. A token is in an assistant turn if more such turns opened before it than have closed."""
    is_start, is_end = (
        marker_indices == MARKERS.index(marker)
        for marker in _ROLE_DELIMITERS["assistant"]
    )
    return (np.cumsum(is_start) - is_start > np.cumsum(is_end)) | (
        is_end & train_on_eos
    )


def _decode_turns(
    encoder: Encoder, ids: np.ndarray, mask: np.ndarray
) -> Iterator[dict]:
    def decode(token_ids: np.ndarray) -> str:
        return encoder.tokenizer.decode(token_ids.tolist(), skip_special_tokens=False)

    role_by_end_marker = {
        closing: role for role, (_, closing) in _ROLE_DELIMITERS.items()
    }
    marker_positions = np.flatnonzero(ids >= encoder.vocabulary_size).tolist()
    turn_start, sections = 0, []
    for pos, next_pos in zip(marker_positions, [*marker_positions[1:], len(ids)]):
        marker = MARKERS[ids[pos] - encoder.vocabulary_size]
        if marker not in role_by_end_marker and marker != "[/ROLE]":
            content_ids = ids[pos + 1 : next_pos]
            sections.append((marker, decode(content_ids)))
            continue
        loss_ids = ids[turn_start:pos][mask[turn_start:pos]]
        # The mask usually covers exactly the text's ids, in which case the decoded text can be reused.
        mask_matches_text = np.array_equal(loss_ids, content_ids)
        yield {
            "start": turn_start,
            "role": role_by_end_marker.get(marker) or sections[-2][1],
            "text": sections[-1][1],
            "loss_text": (
                sections[-1][1]
                if mask_matches_text
                else decode(loss_ids[loss_ids < encoder.vocabulary_size])
            ),
            "formatted": "".join(opening + text for opening, text in sections) + marker,
        }
        turn_start, sections = pos + 1, []

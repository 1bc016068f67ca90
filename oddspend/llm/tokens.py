"""Batch tokenization using a `tokenizers` definition file, much faster than encoding each text separately.

If a tokenizer pre-splits at word boundaries, a text's token ids are the concatenated ids of its words. Texts are
therefore split at those boundaries, only distinct fragments are tokenized, and Arrow reassembles the ids.
"""

import json
import os
import re
import string
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

from oddspend.llm.words import lengths_to_offsets, to_utf8_bytes

# Larger batches contain more repeated fragments, so deduplication saves more work.
ENCODING_BYTES = 2 << 20

_FRAGMENT_CACHE_SIZE = 250_000
_MAX_CACHED_FRAGMENT_LENGTH = 64

# Pre-tokenizer regex used by common lower-casing BPE tokenizers, which drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Byte classes. A byte with class >= _VISIBLE always starts a non-whitespace character.
_UNKNOWN, _SPACE, _NEWLINE, _VISIBLE, _LETTER, _STOP = range(6)
_CHAR_CLASS_BY_BYTE = (
    dict.fromkeys(
        [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)], _VISIBLE
    )
    | dict.fromkeys(string.ascii_letters.encode(), _LETTER)
    | dict.fromkeys(string.punctuation.encode(), _STOP)
    | {ord(" "): _SPACE, ord("\n"): _NEWLINE}
)
_CHAR_CLASS_TABLE = bytes(
    _CHAR_CLASS_BY_BYTE.get(code, _UNKNOWN) for code in range(256)
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Encodes whole texts without adding special tokens. Special token strings in the input are treated as plain text.

    The tokenizer file is read on construction and serialised with the encoder, so executors do not need access to it.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._splits_at_words = _splits_at_words(json.loads(self._definition))
        self.vocabulary_size = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self._remembered: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        pickled_attrs = ("_definition", "_splits_at_words", "vocabulary_size")
        return {name: vars(self)[name] for name in pickled_attrs} | {"_remembered": {}}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, loaded once per task. Single-threaded by default, since a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending `end_id` to each text if given."""
        fragments, fragment_offsets = self._fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        distinct_fragments = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = [
            self._remembered.get(fragment) or self._new_ids(fragment)
            for fragment in distinct_fragments
        ]
        fragment_ids = pa.array(packed_ids, pa.large_binary()).take(
            dict_encoded.indices
        )
        offsets = (
            lengths_to_offsets(pc.binary_length(fragment_ids).to_numpy())[
                fragment_offsets
            ]
            // 4
        )
        ids = np.frombuffer(fragment_ids.buffers()[2] or b"", np.uint32, offsets[-1])
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into fragments, and return the fragments and per-text offsets.

        Splits before a space or newline that precedes a word, after such a newline, and between a letter and punctuation.
        """
        if not self._splits_at_words:
            return texts, np.arange(len(texts) + 1)
        encoded = to_utf8_bytes(texts)
        buffer = b"".join(encoded)
        text_starts = lengths_to_offsets([len(text) for text in encoded])
        classes = np.frombuffer(buffer.translate(_CHAR_CLASS_TABLE), np.uint8)
        next_classes = np.append(classes, np.uint8(_UNKNOWN))
        next_classes[text_starts] = _UNKNOWN
        next_classes = next_classes[1:]
        precedes_word = next_classes >= _VISIBLE
        is_newline = classes == _NEWLINE

        is_boundary = np.append(
            precedes_word & (is_newline | (classes == _SPACE)), True
        )
        is_boundary[1:] |= (precedes_word & is_newline) | (
            (classes == _LETTER) & (next_classes == _STOP)
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(buffer)
        )
        return fragments, np.searchsorted(boundaries, text_starts)

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table mapping each `_PLAIN_WORD` character to its normalised, pre-tokenized form."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        characters = [" ", *filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))]
        normalized = (
            map(normalizer.normalize_str, characters) if normalizer else characters
        )
        pre_tokenized = (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(character))
            for character in normalized
        )
        return str.maketrans(dict(zip(characters, pre_tokenized)))

    def _new_ids(self, fragment: str) -> bytes:
        """Tokenize an uncached fragment and return its packed ids, caching them if the cache limits allow.

        Plain words need no splitting and are passed directly to the tokenizer's model, which is three times faster.
        """
        if self._splits_at_words and _PLAIN_WORD.fullmatch(fragment):
            ids = [
                token.id
                for token in self._model.tokenize(fragment.translate(self._spelling))
            ]
        else:
            ids = self.tokenizer.encode(fragment, add_special_tokens=False).ids
        packed_ids = array("I", ids).tobytes()
        if (
            len(fragment) <= _MAX_CACHED_FRAGMENT_LENGTH
            and len(self._remembered) < _FRAGMENT_CACHE_SIZE
        ):
            self._remembered[fragment] = packed_ids
        return packed_ids

    @cached_property
    def _model(self) -> Model:
        return self.tokenizer.model


def _splits_at_words(definition: dict) -> bool:
    """Return True if no token can span a fragment boundary. Otherwise, texts must be encoded without splitting."""

    def get_steps(stage: dict | None, sequence_key: str) -> list[dict]:
        return stage.get(sequence_key, [stage]) if stage else []

    if definition["model"].get("dropout") or not all(
        token["special"] for token in definition["added_tokens"]
    ):
        return False
    normalizers = get_steps(definition["normalizer"], "normalizers")
    safe_normalizers = (
        {"type": "NFC"},
        {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    )
    match get_steps(definition["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return not normalizers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            *rest,
        ]:
            is_byte_level = all(
                step["type"] == "ByteLevel" and not step["add_prefix_space"]
                for step in rest
            )
            return (
                pattern == _WORD_PATTERN
                and is_byte_level
                and all(step in safe_normalizers for step in normalizers)
            )
    return False


def token_ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence of ids into a binary value of little-endian uint32s, which is cheap for Spark to transfer."""
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

"""Licence notice detection using conditional compression.

A block of text that contains a template compresses better when that template is used as the dictionary. Each block
around a licence keyword is therefore compressed with every template as a raw Zstandard dictionary. The templates that
save the most bytes are then aligned with the block word by word, because a "not" or a version number barely affects
the compressed size but changes the licence.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from oddspend.llm.frames import select_with_doc_id
from oddspend.llm.license_templates import CATEGORIES, TEMPLATES, Template
from oddspend.llm.words import map_texts

# Keyword stems. Every template must contain at least one, because only the text around them is compressed.
LICENSE_KEYWORD_PATTERN = "licen[cs]|copyright|reserved|permission|released|distribut"

_WORD = re.compile(r"[^\W_]+")

# Words that cannot be added or removed without changing what a notice grants.
_SIGNIFICANT_WORD_PATTERN = re.compile(
    r"\d+|not?|non\w*|never|neither|nor|only|except|with(out)?|all|some|nc|nd|sa|sharealike|noderiv\w*|lesser|affero"
    r"|mit|isc|bsd|apache|mozilla|gnu|cc0?"
)
_NEGATIONS = {"not", "never", "t"}

_MAX_BLOCK = 2000

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        [(name, pa.string()) for name in ("license", "category", "wording")]
        + [(name, pa.int32()) for name in ("start", "end", "saved_bytes")]
        + [(name, pa.list_(pa.string())) for name in ("missing_words", "added_words")]
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: str = LICENSE_KEYWORD_PATTERN,
    min_saving: float = 0.4,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return each document's confirmed `licenses`, their most restrictive `category`, and all `findings`.

    A template is a candidate for a block if it saves at least `min_saving` times the bytes it saves on its own text,
    and a match if at least `min_similarity` of the words align. Each finding has its span in code points, the bytes
    saved, the missing and added words, and a `wording`: `exact`, `variant`, or `altered` if a significant word
    differs. Altered findings do not confirm a licence. Overlapping findings are resolved by closest wording, then
    most bytes saved, then template order.

    Matching ignores case, punctuation and line breaks. A null or empty text has no findings and a null category.
    Duplicate rows each get a result. Rows without a doc_id are dropped and other columns are ignored. No shuffle is
    required.
    """
    scanner = _LicenseScanner(templates, cues, min_saving, min_similarity)
    confirmed = F.filter("findings", lambda finding: finding.wording != "altered")
    strictest_first = F.array(*map(F.lit, reversed(CATEGORIES)))
    findings = map_texts(
        scanner.scan, from_arrow_type(_FINDINGS_TYPE).simpleString()
    ).alias("findings")
    return select_with_doc_id(docs, findings).select(
        "doc_id",
        F.sort_array(F.array_distinct(confirmed.license)).alias("licenses"),
        F.get(F.array_intersect(strictest_first, confirmed.category), 0).alias(
            "category"
        ),
        "findings",
    )


class _TemplateMatch(NamedTuple):
    """A match of a template against the word range `first:end` of a block."""

    template: int
    saved_bytes: int
    first: int
    end: int
    missing: list[str]
    added: list[str]

    @property
    def wording(self) -> str:
        differences = self.missing + self.added
        return (
            "altered"
            if any(map(_SIGNIFICANT_WORD_PATTERN.fullmatch, differences))
            else "variant" if differences else "exact"
        )


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[Template],
        cues: str,
        min_saving: float,
        min_similarity: float,
    ):
        self._templates = list(templates)
        self._min_saving = min_saving
        self._min_similarity = min_similarity
        self._cues = re.compile(cues, re.IGNORECASE)
        self._words = [_WORD.findall(template.text.lower()) for template in templates]
        for template in templates:
            if (
                not self._cues.search(template.text)
                or template.category not in CATEGORIES
            ):
                raise ValueError(
                    f"The template for {template.license} needs a cue and one of {CATEGORIES}"
                )
        # Add 25% to allow for comment markers and indentation.
        self._margin = (
            max((len(template.text) for template in templates), default=0) * 5 // 4
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        has_keyword = pc.match_substring_regex(
            texts, self._cues.pattern, ignore_case=True
        )
        for row in pc.indices_nonzero(has_keyword).to_pylist():
            findings[row] = self._findings(texts[row].as_py())
        return pa.array(findings, _FINDINGS_TYPE)

    def _findings(self, text: str) -> list[tuple]:
        candidates = []
        for start, stop in self._blocks(text):
            spans = list(_WORD.finditer(text, start, stop))
            for match in self._matches([span[0].lower() for span in spans]):
                candidates.append(
                    (match, spans[match.first].start(), spans[match.end - 1].end())
                )

        # Blocks may overlap. A match from a block that truncates a notice ranks below one that covers all of it.
        findings, covered = [], bytearray(len(text))
        for match, start, end in sorted(
            candidates, key=lambda candidate: _match_sort_key(candidate[0])
        ):
            if not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                license, category, _ = self._templates[match.template]
                details = match.saved_bytes, match.missing, match.added
                findings.append(
                    (license, category, match.wording, start, end, *details)
                )
        return sorted(findings, key=lambda finding: finding[3])

    def _blocks(self, text: str) -> list[list[int]]:
        """Return bounded-length ranges such that each keyword lies in one with a full margin on both sides."""
        blocks = []
        for keyword in self._cues.finditer(text):
            start = max(keyword.start() - self._margin, 0)
            stop = keyword.end() + self._margin
            if blocks and start < blocks[-1][1] and start - blocks[-1][0] < _MAX_BLOCK:
                blocks[-1][1] = stop
            else:
                blocks.append([start, stop])
        return blocks

    def _matches(self, words: list[str]) -> Iterator[_TemplateMatch]:
        """Verify candidate templates, most bytes saved first. Exact matches are masked for later templates."""
        for saved_bytes, template_idx in self._winners(" ".join(words).encode()):
            remaining_words = list(words)
            while match := self._compare(template_idx, saved_bytes, remaining_words):
                blanks = [""] * (match.end - match.first)
                remaining_words[match.first : match.end] = blanks
                if match.wording == "exact":
                    words[match.first : match.end] = blanks
                yield match

    def _winners(self, block: bytes) -> list[tuple[int, int]]:
        """Return (bytes saved, template index) for each template that meets the threshold, most bytes saved first."""
        baseline, compressors, self_savings = self._compressors
        baseline_size = len(baseline.compress(block))
        savings = [
            (baseline_size - len(compressor.compress(block)), idx)
            for idx, compressor in enumerate(compressors)
        ]
        candidates = [
            (saved, idx)
            for saved, idx in savings
            if saved >= self._min_saving * self_savings[idx]
        ]
        return sorted(candidates, key=lambda candidate: -candidate[0])

    @cached_property
    def _compressors(
        self,
    ) -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor], list[int]]:
        """The baseline compressor, one compressor per template, and the bytes each template saves on its own text.

        Literals are left uncompressed, as at all negative compression levels, so that savings reflect the bytes a
        template matches rather than Huffman coding artefacts.
        """
        params = zstandard.ZstdCompressionParameters(
            window_log=14,
            hash_log=12,
            min_match=4,
            target_length=1,
            strategy=zstandard.STRATEGY_FAST,
        )

        def build_compressor(text: bytes) -> zstandard.ZstdCompressor:
            dictionary = zstandard.ZstdCompressionDict(
                text + b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            return zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )

        texts = [" ".join(words).encode() for words in self._words]
        baseline = build_compressor(b"")
        compressors = [build_compressor(text) for text in texts]
        return (
            baseline,
            compressors,
            [
                len(baseline.compress(text)) - len(compressor.compress(text))
                for text, compressor in zip(texts, compressors)
            ],
        )

    def _compare(
        self, template_idx: int, saved_bytes: int, words: list[str]
    ) -> _TemplateMatch | None:
        """Align the template with the block around their longest common word run. Return None if too dissimilar."""
        template_words = self._words[template_idx]
        block_vocab = set(words)
        if sum(
            word in block_vocab for word in template_words
        ) < self._min_similarity * len(template_words):
            return None
        anchor = SequenceMatcher(
            None, words, template_words, autojunk=False
        ).find_longest_match()
        slack = 1 + int((1 - self._min_similarity) * len(template_words))
        start = max(anchor.a - anchor.b - slack, 0)
        window = words[start : anchor.a - anchor.b + len(template_words) + slack]
        runs = SequenceMatcher(
            None, window, template_words, autojunk=False
        ).get_matching_blocks()[:-1]
        matched_in_window = {
            run.a + offset for run in runs for offset in range(run.size)
        }
        matched_in_template = {
            run.b + offset for run in runs for offset in range(run.size)
        }
        first, end = min(matched_in_window), max(matched_in_window) + 1
        if len(matched_in_template) < self._min_similarity * max(
            len(template_words), end - first
        ):
            return None
        lookbehind = range(max(first - min(matched_in_template) - 1, 0), first)
        first = next((pos for pos in lookbehind if window[pos] in _NEGATIONS), first)
        missing = [
            word
            for pos, word in enumerate(template_words)
            if pos not in matched_in_template
        ]
        added = [
            window[pos] for pos in range(first, end) if pos not in matched_in_window
        ]
        return _TemplateMatch(
            template_idx, saved_bytes, start + first, start + end, missing, added
        )


def _match_sort_key(match: _TemplateMatch) -> tuple:
    return (
        match.wording == "altered",
        len(match.missing) + len(match.added),
        -match.saved_bytes,
        match.template,
    )

"""Detect license notices using conditional compression.

Text that contains a notice compresses much better when the compressor is primed with the notice's
template. Documents are prefiltered in the JVM, so only those with license keywords are sent to Python.
A template-sized window around each keyword is compressed with that template as a raw Zstandard
dictionary, and templates are ranked by bytes saved.
Compression cannot distinguish version 2 from version 3, so candidates are verified with a word-level diff.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airstrata.llm.frames import text_of
from airstrata.llm.license_notices import Template, build_standard_templates
from airstrata.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

#: Every license notice contains at least one of these keywords.
KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights\W+reserved|public\W+domain|redistribut|creative\W+commons|cc(?:0 |\Wby)"

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_LIST_NUMBER_PATTERN = re.compile(r"^\W*?\d[.)](?= )", re.MULTILINE)
# Words that notices use interchangeably, and words that change the meaning of a notice.
_SYNONYMS = {"licence": "license", "v": "version"} | dict.fromkeys(
    ("licenced", "released", "distributed", "available"), "licensed"
)
_CRITICAL_WORD_PATTERN = re.compile(
    r"[\d.]+|not?|non|never|nor|lesser|affero|nc|nd|sa|(non)?commercial|noderivatives|sharealike"
)
_NEGATIONS = {"not", "never"}

# Window padding sizes (extra words on each side) to try around keywords that have no close match.
_EXTRA_WORDS = (0, 2, 4, 8, 16)
_MARGIN_CHARS = 120
_COMPRESSION_LEVEL = 12
_NOTICE_SCHEMA = (
    "license STRING, start BIGINT, end BIGINT, saved_bytes BIGINT, similarity DOUBLE, confirmed BOOLEAN, "
    "differences ARRAY<STRUCT<expected: STRING, found: STRING>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_saving: float = 0.4,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return one row per notice with ``doc_id``, ``license``, its offsets in ``text`` and its diff from the template.

    ``start`` and ``end`` (exclusive) are zero-based character offsets. A template is compared with a window
    if it saves at least the fraction ``min_saving`` of the bytes it saves on its own text. Word-level
    ``similarity`` ignores case, punctuation and line breaks, and ``differences`` lists all other changes.
    A notice is not ``confirmed`` if a difference involves a number, negation or restriction. A notice below
    ``min_similarity`` is also unconfirmed, but is still returned if it shares a :data:`KEYWORD_PATTERN`
    keyword with its template. For unconfirmed notices, ``license`` only identifies the closest template.

    Null text produces no notices. Each row is scanned independently, even if its ID is null or duplicated.
    Other columns are ignored, and empty input produces no rows. Each template must match :data:`KEYWORD_PATTERN`.
    """
    template_pairs = [
        tuple(template)
        for template in (build_standard_templates() if templates is None else templates)
    ]
    if undetectable_ids := [
        license_id
        for license_id, text in template_pairs
        if not re.search(KEYWORD_PATTERN, text)
    ]:
        raise ValueError(
            f"These templates have no word by which they could be found: {undetectable_ids}"
        )
    schema = StructType.fromDDL(f"doc_id BIGINT, {_NOTICE_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(template_pairs, min_saving, min_similarity)
        for batch in batches:
            notices = [
                notice
                | {
                    "doc_id": doc_id.as_py(),
                    "start": offset + notice["start"],
                    "end": offset + notice["end"],
                }
                for doc_id, text in zip(*batch.columns)
                for offset, span_text in _find_candidate_spans(
                    text.as_py(), matcher.margin
                )
                for notice in matcher.notices_in(span_text)
            ]
            yield pa.RecordBatch.from_pylist(notices, arrow_schema)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_of()).alias("text")
    )
    return texts.where(F.col("text").rlike(KEYWORD_PATTERN)).mapInArrow(
        scan_batches, schema
    )


def _find_candidate_spans(text: str, margin: int) -> Iterator[tuple[int, str]]:
    """Yield the offset and text of each span within ``margin`` characters of a keyword, merging overlaps."""
    start = end = 0
    for match in re.finditer(KEYWORD_PATTERN, text):
        if match.start() - margin > end:
            yield start, text[start:end]
            start = match.start() - margin
        end = match.end() + margin
    yield start, text[start:end]


def _tokenize(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the normalized words and their character spans."""
    matches = list(
        _WORD_PATTERN.finditer(
            _LIST_NUMBER_PATTERN.sub(lambda match: " " * len(match[0]), text)
        )
    )
    words = [match[0].lower().removesuffix(".0") for match in matches]
    return [_SYNONYMS.get(word, word) for word in words], [
        match.span() for match in matches
    ]


def _find_keyword_indices(
    text: str, word_spans: Sequence[tuple[int, int]]
) -> list[int]:
    """Return the indices of the words that overlap a keyword match."""
    keyword_offsets = {
        offset
        for match in re.finditer(KEYWORD_PATTERN, text)
        for offset in range(*match.span())
    }
    return [
        idx
        for idx, span in enumerate(word_spans)
        if not keyword_offsets.isdisjoint(range(*span))
    ]


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


class _CompiledTemplate:
    """A tokenized template and a compressor that uses it as a dictionary."""

    def __init__(
        self, license_id: str, text: str, baseline_compressor: zstandard.ZstdCompressor
    ) -> None:
        self.license = license_id
        self.plain = baseline_compressor
        self.words, word_spans = _tokenize(text)
        self.cues = _find_keyword_indices(text, word_spans)
        # Zstandard dictionaries must be at least eight bytes long.
        dictionary = zstandard.ZstdCompressionDict(
            _encode_words(self.words) + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
        )
        self.primed = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=dictionary
        )
        self.best_saving = self.saving(self.words)

    def saving(self, words: Sequence[str]) -> int:
        """Return the number of bytes saved by compressing ``words`` with the template as a dictionary."""
        data = _encode_words(words)
        return len(self.plain.compress(data)) - len(self.primed.compress(data))

    def compare(self, words: list[str], window: slice) -> dict:
        """Align the template with a window of ``words`` and return the notice with its word offsets and exact diff."""
        expected = self.words
        *matches, _ = SequenceMatcher(
            None, expected, words[window], False
        ).get_matching_blocks()
        # Extend the notice to cover the template's unmatched leading and trailing words.
        start = max(window.start + matches[0].b - matches[0].a, 0)
        actual = words[
            start : window.start + matches[-1].b + len(expected) - matches[-1].a
        ]
        diff = SequenceMatcher(None, expected, actual, False)
        changes = [
            (expected[i1:i2], actual[j1:j2])
            for tag, i1, i2, j1, j2 in diff.get_opcodes()
            if tag != "equal"
        ]
        changed_words = [word for change in changes for side in change for word in side]
        matched_indices = [
            start + match.b + idx
            for match in diff.get_matching_blocks()
            for idx in range(match.size)
        ]
        is_negated = not _NEGATIONS.isdisjoint(words[max(start - 1, 0) : start])
        return {
            "license": self.license,
            "start": start,
            "end": start + len(actual),
            "similarity": diff.ratio(),
            "agreement": len(expected) - 2 * len(changed_words),
            "matched": matched_indices,
            "coverage": 2 * len(matched_indices) - len(expected),
            "confirmed": not is_negated
            and not any(map(_CRITICAL_WORD_PATTERN.fullmatch, changed_words)),
            "differences": [
                {"expected": " ".join(old), "found": " ".join(new)}
                for old, new in changes
            ],
        }


class _Matcher:
    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_saving: float,
        min_similarity: float,
    ) -> None:
        self.min_saving = min_saving
        self.min_similarity = min_similarity
        self.by_cue: dict[str, list[tuple[_CompiledTemplate, int]]] = defaultdict(list)
        baseline_compressor = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL)
        for template in (
            _CompiledTemplate(license_id, text, baseline_compressor)
            for license_id, text in templates
        ):
            for idx in template.cues:
                self.by_cue[template.words[idx]].append((template, idx))
        # The margin must reach from a keyword to the edge of any notice, allowing for comment markers and indentation.
        gap_lengths = [
            len(gap) for _, text in templates for gap in re.split(KEYWORD_PATTERN, text)
        ]
        self.margin = _MARGIN_CHARS + max(gap_lengths, default=0)

    def _blocks(
        self, words: list[str], extra_words: int
    ) -> Iterator[tuple[_CompiledTemplate, slice]]:
        """Yield (template, padded window) pairs by aligning each template with ``words`` on shared keywords."""
        alignments = (
            (template, idx - offset)
            for idx, word in enumerate(words)
            for template, offset in self.by_cue.get(word, ())
        )
        for template, start in dict.fromkeys(alignments):
            padding = (
                int(2 * (1 - self.min_similarity) * len(template.words)) + extra_words
            )
            yield template, slice(
                max(start - padding, 0), start + len(template.words) + padding
            )

    def _winners(self, words: list[str], extra_words: int = 0) -> Iterator[dict]:
        """Yield a candidate notice for each (template, window) pair that meets the ``min_saving`` threshold."""
        for template, window in self._blocks(words, extra_words):
            if (
                saved_bytes := template.saving(words[window])
            ) >= self.min_saving * template.best_saving:
                notice = template.compare(words, window)
                is_close = notice["similarity"] >= self.min_similarity
                yield notice | {
                    "saved_bytes": saved_bytes,
                    "close": is_close,
                    "confirmed": is_close and notice["confirmed"],
                }

    def notices_in(self, text: str) -> Iterator[dict]:
        """Yield non-overlapping notices, resolving overlaps by match quality and then by bytes saved.

        Loose matches are only searched for in the gaps between close matches, so they never replace one.
        """
        words, word_spans = _tokenize(text)
        close_matches = _drop_overlapping_notices(
            filter(itemgetter("close"), self._winners(words)),
            "confirmed",
            "agreement",
            "saved_bytes",
        )
        yield from _to_char_offsets(close_matches, word_spans)

        keyword_indices = set(_find_keyword_indices(text, word_spans))
        boundaries = sorted(
            notice[field] for notice in close_matches for field in ("start", "end")
        )
        for start, end in itertools.batched([0, *boundaries, len(words)], 2):
            if not keyword_indices.isdisjoint(range(start, end)):
                candidates = (
                    notice
                    for extra in _EXTRA_WORDS
                    for notice in self._winners(words[start:end], extra)
                )
                loose_matches = (
                    notice
                    for notice in candidates
                    if any(start + idx in keyword_indices for idx in notice["matched"])
                )
                yield from _to_char_offsets(
                    _drop_overlapping_notices(
                        loose_matches, "coverage", "similarity", "saved_bytes"
                    ),
                    word_spans[start:end],
                )


def _drop_overlapping_notices(notices: Iterable[dict], *sort_keys: str) -> list[dict]:
    """Select notices in descending order of ``sort_keys``, skipping any that overlap one already selected."""
    selected, covered_indices = [], set()
    for notice in sorted(notices, key=itemgetter(*sort_keys), reverse=True):
        if covered_indices.isdisjoint(span := range(notice["start"], notice["end"])):
            covered_indices.update(span)
            selected.append(notice)
    return selected


def _to_char_offsets(
    notices: Iterable[dict], word_spans: Sequence[tuple[int, int]]
) -> Iterator[dict]:
    """Convert each notice's ``start`` and ``end`` from word offsets to character offsets."""
    for notice in notices:
        yield notice | {
            "start": word_spans[notice["start"]][0],
            "end": word_spans[notice["end"] - 1][1],
        }

"""License detection using conditional compression.

Candidate blocks are the context windows around license keywords anywhere in a text. Each block is
compressed without a dictionary and then with each template as a raw zstandard dictionary. The more
of a template it contains, the better it compresses. Templates are ranked by bytes saved, then
verified with a word-level diff against the block. The scan is a single pass with no shuffle.
"""

import difflib
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnout.llm.arrays import iter_chunks
from turnout.llm.license_templates import TEMPLATES, LicenseTemplate
from turnout.llm.tables import select_id_and_text

KEYWORD_PATTERN = r"licen[sc]e|copyright|rights\W+reserved|public\W+domain|creative\W+commons|cc\W+by|cc0"

# Only diff a template if it saves at least this fraction of the bytes it saves on its own text.
_MIN_COMPRESSION_SAVING = 0.25
# Maximum fraction of a template's words that may differ in a confirmed or reported finding.
_MAX_CONFIRMED_DIFFERENCE = 0.1
_MAX_REPORTED_DIFFERENCE = 0.3
# Words, other than numbers, that change the meaning of a license statement.
_NEGATIONS = frozenset({"neither", "never", "no", "nor", "not"})
_DISTINGUISHING_WORDS = _NEGATIONS | {
    "affero",
    "lesser",
    "nc",
    "nd",
    "sa",
    "non",
    "noncommercial",
    "except",
}

# Captures version numbers and words, skipping articles and numbered list markers.
_WORD_PATTERN = re.compile(
    r"^\W{0,8}\d[.)]\s|\b(?:an?|the)\b|(\d+(?:\.\d+)*|[^\W\d_]+)", re.I | re.M
)
_CANONICAL_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}


class Finding(NamedTuple):
    """A license match at character offsets ``start`` to ``end``, with its template diff."""

    license_id: str
    start: int
    end: int
    saved_bytes: int
    confirmed: bool
    missing_words: list[str]
    added_words: list[str]


_FINDING_TYPES = [
    pa.string(),
    *[pa.int64()] * 3,
    pa.bool_(),
    *[pa.list_(pa.string())] * 2,
]
_FINDINGS_LIST_TYPE = pa.list_(pa.struct(zip(Finding._fields, _FINDING_TYPES)))
_SCAN_SCHEMA = pa.schema([("doc_id", pa.int64()), ("findings", _FINDINGS_LIST_TYPE)])


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = KEYWORD_PATTERN,
) -> DataFrame:
    """Return ``doc_id``, the sorted confirmed ``licenses`` and all ``findings`` for each row.

    Case, punctuation, line wrapping, articles and list numbers are ignored. A finding is confirmed
    if at most 10% of the template's words differ, none of them is a number or distinguishing word,
    and no negation directly precedes it. Other matches differing by up to 30% are reported for
    review. Null and empty texts have no findings. Every template must match the regex ``cues``.
    """
    if undetectable_ids := [
        license_id
        for license_id, text in templates
        if not re.search(cues, text, re.IGNORECASE)
    ]:
        raise ValueError(
            f"these templates have no cue, and could never be found: {undetectable_ids}"
        )
    texts = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    scanned = texts.mapInArrow(
        partial(_scan_batches, templates, cues), from_arrow_schema(_SCAN_SCHEMA)
    )
    confirmed_ids = F.filter("findings", lambda finding: finding["confirmed"])[
        "license_id"
    ]
    licenses = F.array_sort(F.array_distinct(confirmed_ids))
    return scanned.select("doc_id", licenses.alias("licenses"), "findings")


def _scan_batches(
    templates: Sequence[LicenseTemplate], cues: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scanner = LicenseScanner(templates, cues)
    for docs in iter_chunks(batches):
        keyword_mask = pc.match_substring_regex(
            docs["text"], cues, ignore_case=True
        ).to_pylist()
        findings = [
            scanner.scan(text.as_py()) if has_keyword else []
            for text, has_keyword in zip(docs["text"], keyword_mask)
        ]
        yield pa.record_batch(
            [docs["doc_id"], pa.array(findings, _FINDINGS_LIST_TYPE)], _SCAN_SCHEMA
        )


class LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], cues: str):
        self._cues = re.compile(cues, re.IGNORECASE)
        self._alone = _build_compressor([])
        self._reach = 2 * max((len(text) for _, text in templates), default=0)
        self._templates = []
        for license_id, text in templates:
            words, _ = _tokenize(text, 0, len(text))
            compressor = _build_compressor(words)
            data = _join_and_pad(words)
            full_saving = len(self._alone.compress(data)) - len(
                compressor.compress(data)
            )
            self._templates.append(
                (license_id, words, compressor, _MIN_COMPRESSION_SAVING * full_saving)
            )
        self._vocabulary = {
            word for _, words, _, _ in self._templates for word in words
        }

    def scan(self, text: str) -> list[Finding]:
        """Return findings sorted by offset, keeping the best-scoring one where they overlap."""
        blocks = (_tokenize(text, start, end) for start, end in self._blocks(text))
        candidates = [
            candidate
            for words, spans in blocks
            for candidate in self._search(words, spans)
        ]
        findings, is_covered = [], bytearray(len(text))
        for _, finding in sorted(
            candidates, key=lambda x: (-x[0], -x[1].saved_bytes, x[1])
        ):
            if not any(is_covered[finding.start : finding.end]):
                is_covered[finding.start : finding.end] = b"\1" * (
                    finding.end - finding.start
                )
                findings.append(finding)
        return sorted(findings, key=lambda finding: finding.start)

    def rank(self, words: list[str]) -> list[tuple[int, str, list[str]]]:
        """Return the templates that meet the compression threshold, by bytes saved descending.

        Out-of-vocabulary words are dropped, as they would mask the savings from a short template.
        """
        data = _join_and_pad([word for word in words if word in self._vocabulary])
        baseline_size = len(self._alone.compress(data))
        candidates = [
            (saved_bytes, license_id, template)
            for license_id, template, compressor, min_saving in self._templates
            if (saved_bytes := baseline_size - len(compressor.compress(data)))
            >= min_saving
        ]
        return sorted(candidates, reverse=True)

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield bounded character ranges such that each keyword's context window fits in one."""
        position = 0
        while match := self._cues.search(text, position):
            position = match.end() + self._reach
            yield max(match.start() - self._reach, 0), position + self._reach

    def _search(
        self, words: list[str], spans: list[tuple]
    ) -> Iterator[tuple[int, Finding]]:
        """Yield a word-level match score and a finding for each occurrence of a ranked template."""
        for saved_bytes, license_id, template in self.rank(words):
            for start, end, missing, added in _find_fuzzy_matches(template, words):
                changed = missing + added
                confirmed = (
                    len(changed) <= _MAX_CONFIRMED_DIFFERENCE * len(template)
                    and not any(
                        word in _DISTINGUISHING_WORDS or word[0].isdigit()
                        for word in changed
                    )
                    and _NEGATIONS.isdisjoint(words[max(start - 2, 0) : start])
                )
                char_span = spans[start][0], spans[end - 1][1]
                finding = Finding(
                    license_id, *char_span, saved_bytes, confirmed, missing, added
                )
                yield len(template) - len(missing) - len(changed), finding


def _tokenize(
    text: str, start: int, end: int
) -> tuple[list[str], list[tuple[int, int]]]:
    matches = [match for match in _WORD_PATTERN.finditer(text, start, end) if match[1]]
    words = [match[1].lower() for match in matches]
    return [_CANONICAL_SPELLINGS.get(word, word) for word in words], [
        match.span(1) for match in matches
    ]


def _join_and_pad(words: list[str]) -> bytes:
    """Join words into bytes, padded because zstandard skips matches at the end of its input."""
    return f" {' '.join(words)} ".encode() + bytes(32)


def _build_compressor(template: list[str]) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        _join_and_pad(template), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    # Lower compression levels miss some matches in a short dictionary.
    return zstandard.ZstdCompressor(level=19, dict_data=dictionary)


def _find_fuzzy_matches(
    template: list[str], words: list[str]
) -> Iterator[tuple[int, int, list, list]]:
    """Yield word ranges that approximately match the template, with missing and added words."""
    max_edits = int(_MAX_REPORTED_DIFFERENCE * len(template))
    matcher = difflib.SequenceMatcher(None, template, words, autojunk=False)
    pending_ranges = [(0, len(words))]
    while pending_ranges:
        low, high = pending_ranges.pop()
        seed = matcher.find_longest_match(0, len(template), low, high)
        if seed.size < max(min(len(template) // 2, 3), 1):
            continue
        # Align only around the longest common run, so unrelated words do not extend the match.
        offset = max(seed.b - seed.a - max_edits, low)
        window = words[offset : min(seed.b - seed.a + len(template) + max_edits, high)]
        opcodes = difflib.SequenceMatcher(
            None, template, window, autojunk=False
        ).get_opcodes()
        equal_ops = [op for op in opcodes if op[0] == "equal"]
        start, end = equal_ops[0][3], equal_ops[-1][4]
        changes = [op[1:] for op in opcodes if op[0] != "equal"]
        missing = [word for i, j, _, _ in changes for word in template[i:j]]
        added = [
            word for _, _, i, j in changes if start <= i < end for word in window[i:j]
        ]
        if len(missing) + len(added) <= max_edits:
            yield offset + start, offset + end, missing, added
        pending_ranges += [(low, seed.b), (seed.b + seed.size, high)]

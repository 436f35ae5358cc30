"""Detect licences and rights notices in texts using ordered pattern-matching rules."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from importlib.resources import files
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from spyhop.llm.arrays import collapse_spaces
from spyhop.llm.tasks import Columns, with_text_columns
from spyhop.llm.texts import TextBlock

_SCHEMA = (
    "n_words long, score double, detections array<struct<"
    "label: string, first_word: long, last_word: long, confidence: double, pinned: boolean>>"
)

_VERSION = "(?:v ?|ver |version )?"
_PATTERN_MACROS = {
    "<lic>": "licen[cs]e",
    "<v>": _VERSION,
    r"<v:(\d)>": rf"{_VERSION}\1(?: 0)?",
    "<later>": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?later(?: version)?",
    "<gap>": "(?:[^ ]+ ){0,8}?",
    "<year>": "(?:19|20)[0-9][0-9]",
}

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class Rule:
    """A regular expression that matches whole words in the output of :func:`normalise`.

    It runs only on texts in which a word starts with one of its ``keywords``. A rule without a
    ``label`` is not reported but still suppresses other matches. A ``pinned`` rule is exempt from
    suppression: all its matches are reported, and they suppress no others.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int = 0
    confidence: float = 0.9
    pinned: bool = False

    @classmethod
    def for_phrase(cls, phrase: str, label: str) -> Rule:
        """Create a pinned rule that matches every occurrence of the normalized ``phrase``."""
        normalized_phrase = normalise(phrase.encode()).strip(" ")
        return cls(
            label, (normalized_phrase,), re.escape(normalized_phrase), pinned=True
        )


class Detection(NamedTuple):
    rule: Rule
    first_word: int
    last_word: int


@cache
def standard_rules() -> tuple[Rule, ...]:
    """Load the rules from ``license_rules.txt`` in file order."""
    rules = []
    for line in (
        files(__package__).joinpath("license_rules.txt").read_text("utf-8").splitlines()
    ):
        if line.startswith("["):
            priority, confidence = line.strip("[]").split()
        elif line and not line.startswith("#"):
            label, raw_keywords, pattern = line.split(maxsplit=2)
            for macro, expansion in _PATTERN_MACROS.items():
                pattern = re.sub(macro, expansion, pattern)
            keywords = tuple(raw_keywords.replace("_", " ").split(","))
            rules.append(
                Rule(
                    label.strip("-") or None,
                    keywords,
                    pattern,
                    int(priority),
                    float(confidence),
                )
            )
    return tuple(rules)


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] | None = None, text: str = "text"
) -> DataFrame:
    """Scan each text with ``rules`` (the standard rules by default), without a shuffle.

    Adds ``n_words``, ``detections`` in text order (label, zero-based first and last word index,
    confidence, and whether the rule is pinned) and ``score``, their highest confidence or 0.

    A null or empty text has no words and no detections; long texts are scanned in full. Ties are
    broken by rule order. Every row is scanned, including duplicates, and empty input gives an empty
    result. Other columns pass through, unless replaced by a new column of the same name.
    """
    scanner = LicenseScanner(standard_rules() if rules is None else rules)
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(scanner)
    return with_text_columns(
        docs, text, lambda texts: broadcast_scanner.value.measure(texts), _SCHEMA
    )


def normalise(text: bytes) -> str:
    """Return the text's words with A-Z lowercased, separated and padded by single spaces."""
    codes = np.frombuffer(b" %b " % text.translate(_BYTE_NORMALIZATION_TABLE), np.uint8)
    return collapse_spaces(codes).tobytes().decode(errors="replace")


class LicenseScanner:
    """Applies rules to each text: keyword prefilter, regex matching, then overlap suppression."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = tuple(rules)
        self._patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]

    def measure(self, texts: TextBlock) -> Columns:
        columns = defaultdict(list)
        for normalized_text in map(normalise, texts):
            detections = self.detect(normalized_text)
            columns["n_words"].append(normalized_text.count(" ") - 1)
            columns["score"].append(
                max((d.rule.confidence for d in detections), default=0.0)
            )
            columns["detections"].append(
                [
                    (rule.label, *span, rule.confidence, rule.pinned)
                    for rule, *span in detections
                ]
            )
        return columns

    def detect(self, normalized_text: str) -> list[Detection]:
        keyword_hits = self._keywords.iter(normalized_text) if self._keywords else ()
        rule_ids = sorted(
            {rule_id for _, rule_ids in keyword_hits for rule_id in rule_ids}
        )
        spans = [
            (rule_id, span)
            for rule_id in rule_ids
            for span in self._spans(rule_id, normalized_text)
        ]
        if not spans:
            return []
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized_text.encode("utf-32-le"), "<u4") == ord(" ")
        )
        word_spans = np.searchsorted(
            space_offsets, [span for _, span in spans]
        ).tolist()
        detections = [
            Detection(self._rules[rule_id], first, stop - 1)
            for (rule_id, _), (first, stop) in zip(spans, word_spans)
        ]
        pinned = [d for d in detections if d.rule.pinned]
        unsuppressed = _suppress_overlaps(d for d in detections if not d.rule.pinned)
        reported = [d for d in [*pinned, *unsuppressed] if d.rule.label]
        return sorted(reported, key=lambda d: (d.first_word, d.last_word))

    def _spans(self, rule_id: int, normalized_text: str) -> Iterator[tuple[int, int]]:
        """Yield the character span of every match of a rule, including overlapping matches."""
        start = 0
        while match := self._patterns[rule_id].search(normalized_text, start):
            yield match.span()
            start = match.start() + 1

    @cached_property
    def _keywords(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for rule_id, rule in enumerate(self._rules):
            for keyword in rule.keywords:
                automaton.add_word(
                    f" {keyword}", (*automaton.get(f" {keyword}", ()), rule_id)
                )
        automaton.make_automaton()
        return automaton


def _suppress_overlaps(detections: Iterable[Detection]) -> Iterator[Detection]:
    """Drop detections that overlap one of higher priority or lie within one of equal priority.

    Ties on span and priority are broken by rule order.
    """
    priority_by_word: dict[int, int] = {}
    max_end_by_word: dict[int, int] = {}
    ranked = sorted(
        detections, key=lambda d: (-d.rule.priority, d.first_word - d.last_word)
    )
    for rule, first, last in ranked:
        span = range(first, last + 1)
        is_outranked = any(
            priority_by_word.get(word, rule.priority) > rule.priority for word in span
        )
        if is_outranked or max_end_by_word.get(first, -1) >= last:
            continue
        for word in span:
            priority_by_word[word] = rule.priority
            max_end_by_word[word] = max(max_end_by_word.get(word, last), last)
        yield Detection(rule, first, last)

"""Detect and redact secrets using known patterns and entropy thresholds per character class."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from railboard.llm import tasks
from railboard.llm.words import text_or_empty

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


class Span(NamedTuple):
    """A finding, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


class SecretPattern(NamedTuple):
    """A regex whose matches are reported if ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    min_chars: int
    group: int = 0


class CharacterClass(NamedTuple):
    """A character set whose runs are secrets if any ``window`` reaches ``min_bits`` of entropy.

    A shorter run of at least ``min_chars`` is treated as a single window, with the threshold scaled
    in proportion to the maximum entropy for its length.
    """

    characters: str
    window: int
    min_bits: float
    min_chars: int = 16

    @property
    def pattern(self) -> str:
        return f"[{self.characters}]{{{min(self.min_chars, self.window)},}}"

    def is_random(self, candidate: str) -> bool:
        window_size = min(len(candidate), self.window)
        min_bits = self.min_bits * math.log(window_size, self.window)
        return any(
            entropy >= min_bits for entropy in window_entropies(candidate, window_size)
        )


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_chars=12,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", min_chars=18),
    SecretPattern("hex", r"[0-9a-f]{16,}", min_chars=16),
)

# Standard and URL-safe Base64, uppercase Base32 and Base36, and hexadecimal; largest set first.
CHARACTER_CLASSES = (
    CharacterClass("A-Za-z0-9+/_-", window=20, min_bits=3.8),
    CharacterClass("A-Z0-9", window=20, min_bits=3.5),
    CharacterClass("0-9A-Fa-f", window=20, min_bits=3.0),
)

# High-entropy false positives: names and paths made of words and short numbers, plain numbers,
# UUIDs, published integrity hashes, placeholders, and sequential characters.
ALLOW_LIST = (
    r"\A(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|v?\d{1,4}+(?![A-Za-z\d])|[+/_-])++\Z",
    r"\A[\d+/_-]+\Z",
    r"(?i)\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\Z",
    r"\Asha(?:256-.{,43}|384-.{,64}|512-.{,86})",
    r"(?i)example|placeholder|changeme|xxxxxx",
    r"(?i)abcdefgh|01234567",
)

_SEGMENT_PATTERN = re.compile(r"[^/_-]+")


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret detector. The allow list applies only to entropy-based findings.

    An allow list entry suppresses only the segments of a candidate (delimited by ``/``, ``_`` and
    ``-``) that its match overlaps. The remainder on each side is checked as a separate candidate.

    Patterns and character classes must be valid in both Python and RE2, which is used as a fast
    pre-filter to skip most texts.
    """

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans sorted by start, then by pattern order, with entropy last."""
        combined_pattern = "|".join(
            f"(?:{rule.pattern})" for rule in (*self.shapes, *self.classes)
        )
        findings: list[list[Span]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(pc.match_substring_regex(texts, combined_pattern)):
            text = texts[row].as_py()
            spans = list(self._by_shape(text))
            findings[row] = sorted(
                [*spans, *self._by_entropy(text, spans)], key=lambda s: s.start
            )
        return findings

    def _by_shape(self, text: str) -> Iterator[Span]:
        for rule in self.shapes:
            for match in re.finditer(rule.pattern, text, re.ASCII):
                if len(match[rule.group]) >= rule.min_chars:
                    yield Span(rule.kind, *match.span())

    def _by_entropy(self, text: str, known_spans: list[Span]) -> Iterator[Span]:
        """Yield each high-entropy run in full, unless findings or allowed strings already cover it."""
        is_covered = np.zeros(len(text), bool)
        for span in known_spans:
            is_covered[span.start : span.end] = True
        for char_class in self.classes:
            pattern = re.compile(char_class.pattern)
            pending = list(pattern.finditer(text))
            while pending:
                match = pending.pop()
                candidate = match[0]
                match_slice = slice(*match.span())
                if is_covered[match_slice].all():
                    continue
                is_allowed = self._allowed(candidate)
                if is_allowed.any():
                    is_covered[match_slice] |= is_allowed
                    boundaries = np.flatnonzero(
                        np.diff(is_allowed, prepend=True, append=True)
                    )
                    for start, end in match.start() + boundaries.reshape(-1, 2):
                        pending += pattern.finditer(text, start, end)
                elif char_class.is_random(candidate):
                    is_covered[match_slice] = True
                    yield Span("entropy", *match.span())

    def _allowed(self, candidate: str) -> np.ndarray:
        """Return a mask of the segments that overlap an allow list match, including separators."""
        is_matched = np.zeros(len(candidate), bool)
        for pattern in self.allow_list:
            for match in re.finditer(pattern, candidate):
                is_matched[match.start() : match.end()] = True
        is_allowed = is_matched.copy()
        for start, end in map(re.Match.span, _SEGMENT_PATTERN.finditer(candidate)):
            if is_matched[start:end].any():
                is_allowed[max(start - 1, 0) : end + 1] = True
        return is_allowed


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, in bits per character.

    Entropy is ``log2(n) - sum(c * log2(c)) / n``, and each step changes only two counts.
    """
    terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts: Counter[str] = Counter()
    total = 0.0
    for index, char_in in enumerate(text):
        if index >= window_size:
            char_out = text[index - window_size]
            counts[char_out] -= 1
            total -= terms[counts[char_out] + 1] - terms[counts[char_out]]
        total += terms[counts[char_in] + 1] - terms[counts[char_in]]
        counts[char_in] += 1
        if index >= window_size - 1:
            yield math.log2(window_size) - total / window_size


def find_secret_spans(
    text: Column | str, scanner: SecretScanner = SecretScanner()
) -> Column:
    """Return all secret spans in a text as ``SPANS_TYPE``. Null or empty text has no spans."""
    return tasks.map_column(text_or_empty(text), scanner.scan, SPANS_TYPE)


def redacted(
    text: Column | str,
    scanner: SecretScanner = SecretScanner(),
    marker: str = "[SECRET]",
) -> Column:
    """Replace secrets with ``marker``, merging overlapping spans. Null becomes an empty string."""

    def redact(texts: pa.Array) -> pa.Array:
        findings = scanner.scan(texts)
        matched_rows = [row for row, spans in enumerate(findings) if spans]
        replacements = pa.array(
            [
                _replace_spans(texts[r].as_py(), findings[r], marker)
                for r in matched_rows
            ],
            texts.type,
        )
        return pc.replace_with_mask(texts, pa.array(map(bool, findings)), replacements)

    return tasks.map_column(text_or_empty(text), redact, "string")


def _replace_spans(text: str, spans: list[Span], marker: str) -> str:
    segments, position = [], 0
    for span in spans:
        if span.start >= position:
            segments.append(text[position : span.start])
        position = max(position, span.end)
    return marker.join([*segments, text[position:]])

"""Scan for licence notices: fingerprints pick candidates, an alignment measures and locates them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import DataFrame, functions as F

from agroclimate.llm.common import map_texts
from agroclimate.llm.notices import NOTICES

WORD = re.compile("[a-z0-9]+")
GRAM, WINDOW = 3, 2
ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class Match:
    template: int
    coverage: float
    matched: int
    first: int
    last: int


def winnow(codes: np.ndarray) -> list[int]:
    """Positions of the smallest code in every window of ``WINDOW``, the first window included."""
    spread = (codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)
    last = max(1, len(codes) - WINDOW + 1)
    return sorted({i + int(np.argmin(spread[i : i + WINDOW])) for i in range(last)}) if len(codes) else []


def align(template: list[int], words: list[int], start: int, band: int) -> tuple[int, int, int]:
    """Most template words found in order near ``start``, with the first and last word they match.

    Word ``i`` of the template may match the text only within ``band`` words of ``start + i``.
    """
    width = 2 * band + 1
    row = [(0, 0, 0)] * (width + 1)
    for i, word in enumerate(template):
        now = [(0, 0, 0)] * (width + 1)
        for d in range(width):
            at = start + i + d - band
            best = row[d + 1]  # this template word is missing in the text
            if d and now[d - 1][0] > best[0]:
                best = now[d - 1]  # this word of the text is extra
            if 0 <= at < len(words) and words[at] == word and row[d][0] + 1 > best[0]:
                n, first, _ = row[d]
                best = (n + 1, first if n else at, at)
            now[d] = best
        row = now
    return max(row, key=lambda cell: (cell[0], cell[1] - cell[2]))


class Scanner:
    """Finds the ``notices`` in texts; every shared run of ``GRAM + WINDOW - 1`` words makes a candidate."""

    def __init__(self, notices: Iterable[tuple[str, str]], min_coverage: float):
        self.min_coverage = min_coverage
        texts = [WORD.findall(text.lower()) for _, text in notices]
        self.codes = {word: k for k, word in enumerate(sorted(set().union(*texts)), 1)}
        self.templates = [[self.codes[word] for word in words] for words in texts]
        self.index: dict[int, list[tuple[int, int]]] = {}
        for k, template in enumerate(self.templates):
            grams = self.grams(np.array(template, np.int64))
            for at in winnow(grams):
                self.index.setdefault(int(grams[at]), []).append((k, at))
        self.known = np.array(sorted(self.index), np.int64)

    def grams(self, words: np.ndarray) -> np.ndarray:
        base = len(self.codes) + 1
        return (words[:-2] * base + words[1:-1]) * base + words[2:] if len(words) >= GRAM else np.zeros(0, np.int64)

    def scan(self, text: str) -> list[tuple[Match, int, int]]:
        """Matches that don't overlap, the one with more words first, with their character offsets."""
        lowered = text.lower()
        if len(lowered) != len(text):
            lowered = text.translate(ASCII_LOWER)
        words = [self.codes.get(word, 0) for word in WORD.findall(lowered)]
        grams = self.grams(np.array(words, np.int64))
        hits = np.flatnonzero(np.isin(grams, self.known))
        if not len(hits):
            return []
        starts = sorted({(k, int(at) - own) for at in hits for k, own in self.index[int(grams[at])]})
        found = []
        for k, group in groupby(starts, key=lambda x: x[0]):
            template, reached = self.templates[k], None
            band = max(2, len(template) // 10)
            for _, start in group:
                if reached is not None and start <= reached + band:
                    continue
                reached = start
                matched, first, last = align(template, words, start, band)
                extra = last - first + 1 - matched
                coverage = matched / (len(template) + extra)
                if coverage >= self.min_coverage:
                    found.append(Match(k, coverage, matched, first, last))
        spans = [m.span() for m in WORD.finditer(lowered)]
        taken, covered = [], np.zeros(len(words), bool)
        for match in sorted(found, key=lambda m: (-m.matched, -m.coverage, m.first, m.template)):
            if not covered[match.first : match.last + 1].any():
                covered[match.first : match.last + 1] = True
                taken.append(match)
        return [(m, spans[m.first][0], spans[m.last][1]) for m in sorted(taken, key=lambda m: m.first)]


def find_licenses(
    docs: DataFrame,
    notices: Iterable[tuple[str, str]] = NOTICES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_coverage: float = 0.8,
) -> DataFrame:
    """One row per notice found: id, ``license``, ``coverage``, ``matched_words`` and the span ``start`` to ``end``.

    The coverage is the share of the notice's words that are there; other words within the span lower it.
    Spans are character offsets. Texts without a notice, null and empty ones included, give
    no row; repeated rows are scanned one by one.
    """
    notices = list(notices)

    def start() -> Callable[[str], list[tuple]]:
        scanner = Scanner(notices, min_coverage)
        return lambda text: [
            (notices[m.template][0], m.coverage, m.matched, first, end) for m, first, end in scanner.scan(text)
        ]

    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    added = "license string, coverage double, matched_words int, start int, end int"
    return map_texts(source, added, start).withColumnRenamed("doc", id_col)

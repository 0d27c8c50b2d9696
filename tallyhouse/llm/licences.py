"""Detect licences by matching passages against templates using the Dice coefficient of their word bigrams.

Treating bigrams as multisets, a passage of size p and a template of size t with overlap s score 2s / (p + t). A score
of at least d requires p and s to be at least t * d / (2 - d), and p to be at most t * (2 - d) / d. These bounds prune
nearly all templates for a document, and nearly all passages for a template, without a full comparison.
"""

import re
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.licence_templates import TEMPLATES
from tallyhouse.llm.rows import text_or_empty

MIN_DICE = 0.9
FINDINGS_TYPE = "array<struct<licence: string, dice: double, start: long, end: long>>"

# Spelling variants and synonyms that do not change which licence a notice refers to.
_EQUIVALENTS = {
    "licence": "license",
    "https": "http",
    **dict.fromkeys(
        ("licenced", "released", "distributed", "published", "available"), "licensed"
    ),
    **dict.fromkeys(
        (
            "code",
            "content",
            "document",
            "file",
            "library",
            "program",
            "project",
            "software",
        ),
        "work",
    ),
}
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_SENTENCE_OR_LINE_END = re.compile(r"[.!?]\W*?\s|\n")
_EPSILON = 1e-9


class LicenceTemplate(NamedTuple):
    """The bigram counts of a licence text, with the minimum and maximum size of a matching passage."""

    licence: str
    bigrams: Counter
    least: int
    most: int


class LicenceMatch(NamedTuple):
    licence: str
    dice: float
    start: int
    end: int


def _fold_case(text: str) -> str:
    """Lowercase `text` while preserving its length. The dotted capital I is the only letter that would expand."""
    return text.replace("İ", "I").lower()


def _bigrams(lowercased: str) -> Iterator[tuple[str, str]]:
    words = _WORD.findall(lowercased)
    return pairwise(map(_EQUIVALENTS.get, words, words))


def word_bigrams(text: str) -> Counter:
    """Count the word bigrams in `text` after normalising case, punctuation, line breaks and synonyms."""
    return Counter(_bigrams(_fold_case(text)))


class LicenceMatcher:
    """Matches text against licence templates, using an inverted bigram index to bound the overlap with each one."""

    def __init__(self, templates: Iterable[tuple[str, str]], min_dice: float):
        if not 0 < min_dice <= 1:
            raise ValueError(
                "The least Dice coefficient must be above 0 and at most 1."
            )
        self._min_dice = min_dice
        self._templates = []
        self._holders = defaultdict(list)
        ratio = min_dice / (2 - min_dice)
        for idx, (licence, template_text) in enumerate(templates):
            bigrams = word_bigrams(template_text)
            min_size = ceil(bigrams.total() * ratio - _EPSILON)
            max_size = floor(bigrams.total() / ratio + _EPSILON)
            self._templates.append(
                LicenceTemplate(licence, bigrams, min_size, max_size)
            )
            for bigram in bigrams.elements():
                self._holders[bigram].append(idx)
        self._known = frozenset(self._holders)

    def find(self, text: str) -> list[LicenceMatch]:
        lowercased = _fold_case(text)
        shared_bigrams = self._known.intersection(_bigrams(lowercased))
        max_overlaps = Counter(
            idx for bigram in shared_bigrams for idx in self._holders[bigram]
        )
        candidates = [
            self._templates[idx]
            for idx, n in max_overlaps.items()
            if n >= self._templates[idx].least
        ]
        if not candidates:
            return []
        bigrams = list(_bigrams(lowercased))
        word_spans = [word.span() for word in _WORD.finditer(lowercased)]
        segment_ends = (
            bisect_left(word_spans, (end.end(),))
            for end in _SENTENCE_OR_LINE_END.finditer(lowercased)
        )
        breaks = sorted({0, len(word_spans), *segment_ends})
        matches = (
            match
            for template in candidates
            for match in self._matches(template, bigrams, breaks)
        )
        selected: list[tuple[int, int, LicenceMatch]] = []
        for _, licence, start, end, dice in sorted(matches):
            insert_idx = bisect_left(selected, (end,))
            if not insert_idx or selected[insert_idx - 1][1] <= start:
                insort(
                    selected,
                    (
                        start,
                        end,
                        LicenceMatch(
                            licence, dice, word_spans[start][0], word_spans[end - 1][1]
                        ),
                    ),
                )
        return [finding for _, _, finding in selected]

    def _matches(
        self,
        template: LicenceTemplate,
        bigrams: list[tuple[str, str]],
        breaks: list[int],
    ) -> Iterator[tuple]:
        """Yield the passages between sentence or line breaks that match `template`.

        Each tuple starts with a sort key: the number of unshared bigrams minus the number of shared bigrams.
        """
        template_size = template.bigrams.total()
        hits = [pos for pos, bigram in enumerate(bigrams) if bigram in template.bigrams]
        for start in breaks:
            if (
                bisect_left(hits, start + template.most) - bisect_left(hits, start)
                < template.least
            ):
                continue
            min_end = start + template.least + 1
            max_end = start + template.most + 1
            for end in breaks[
                bisect_left(breaks, min_end) : bisect_right(breaks, max_end)
            ]:
                overlap = (Counter(bigrams[start : end - 1]) & template.bigrams).total()
                total_size = end - 1 - start + template_size
                if 2 * overlap >= (self._min_dice - _EPSILON) * total_size:
                    yield total_size - 4 * overlap, template.licence, start, end, 2 * overlap / total_size


def scan_licences(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add a `licences` array with the `licence`, `dice`, `start` and `end` (in code points) of each template match.

    `templates` are (identifier, text) pairs. A passage is any contiguous sequence of lines or sentences, up to the
    full text, so notices are detected in documents of any length. When matches overlap, the one with the highest
    count of shared minus unshared bigrams is kept. Ties are broken by identifier, then by the earlier passage.

    Null or empty text produces no matches. Rows are scanned independently without a shuffle, so duplicate rows and
    empty input pass through. An existing `licences` column is overwritten.
    """
    matcher = LicenceMatcher(templates, min_dice)
    findings = map_batches(
        docs.sparkSession,
        text_or_empty(),
        FINDINGS_TYPE,
        lambda: lambda texts: list(map(matcher.find, texts.to_pylist())),
    )
    return docs.withColumn("licences", findings)

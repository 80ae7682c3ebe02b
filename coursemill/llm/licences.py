"""Detect licence notices using the Dice coefficient of word bigrams.

Texts and templates are normalized the same way: ASCII punctuation is removed, A-Z are lowercased,
and "licence" becomes "license". A notice is a small part of a document, so templates are compared
with every *passage*, a span of whole sentences, lines or words. A coefficient of ``t`` requires set
sizes within a factor of ``(2 - t) / t`` of each other. This size filter prunes templates first per
document, which usually eliminates all of them, and then per passage.

A partial-sentence match counts only if it distinguishes its licence from the others. For example,
"Released under the" is similar to "Released under the GPLv2" but does not identify a licence.
"""

import re
from bisect import bisect_left, bisect_right
from collections import OrderedDict
from collections.abc import Container, Iterator, Sequence
from itertools import groupby, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.batches import distinct, make_text_udf
from coursemill.llm.licence_templates import TEMPLATES
from coursemill.llm.words import PUNCTUATION, Words, hash_ngrams, split_words

MIN_DICE = 0.8

_SENTENCE_END_PATTERN = re.compile(r"[.!?:]\s+|\n\s*")
_WORD_PATTERN = re.compile(f"[^{re.escape(PUNCTUATION.decode())}]+")
_NOTICES_TYPE = (
    "array<struct<licence: string, dice: double, start: bigint, end: bigint>>"
)
_NOTICE_FIELDS = {
    "licence": pa.string(),
    "dice": pa.float64(),
    "start": pa.int64(),
    "end": pa.int64(),
}


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Match each ``doc_id, text`` row against ``(licence, text)`` templates, without a shuffle.

    Returns ``doc_id``, the sorted ``licences`` found and their ``notices``: the licence, the Dice
    coefficient and the passage's ``start`` and ``end`` offsets in code points. When notices
    overlap, the highest score is kept. Ties prefer the longer template, then whole sentences, then
    the shorter passage, then the first licence by name.

    Texts are never truncated, and a null or empty text has no notices. Each row's result depends
    only on its text, not its id. Other columns are ignored, and empty input produces empty output.
    """
    notices = make_text_udf(_LicenceScanner(templates, min_dice).scan, _NOTICES_TYPE)(
        "text"
    )
    scanned_docs = docs.select("doc_id", notices.alias("notices"))
    return scanned_docs.withColumn(
        "licences", F.sort_array(F.array_distinct("notices.licence"))
    )


def _hash_bigrams(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return normalized words and bigram hashes, including bigrams that cross text boundaries."""
    words = split_words(texts, PUNCTUATION)
    words = words._replace(
        vocabulary=pc.replace_substring(words.vocabulary, "licenc", "licens")
    )
    return words, hash_ngrams(words.hashes(), 2)


class _LicenceScanner:
    """Matches texts against licence templates, stored as bigram sets sorted by size."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_dice: float):
        bigram_sets = [
            (licence, set(_hash_bigrams(pa.array([text]))[1].tolist()))
            for licence, text in templates
        ]
        self.templates = sorted(
            (pair for pair in bigram_sets if pair[1]), key=lambda pair: len(pair[1])
        )
        self.sizes = np.array([len(bigrams) for _, bigrams in self.templates], int)
        self.known = pd.Index(
            list(set().union(*(bigrams for _, bigrams in bigram_sets))), np.uint64
        )
        self.holders = np.zeros((len(self.known), len(self.templates)), bool)
        for i, (_, bigrams) in enumerate(self.templates):
            self.holders[self.known.get_indexer(np.fromiter(bigrams, np.uint64)), i] = (
                True
            )
        self.min_dice = min_dice
        self.size_ratio = (2 - min_dice) / min_dice + 1e-9

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the licence notices found in each text."""
        words, bigrams = _hash_bigrams(texts)
        bigram_ids = self.known.get_indexer(bigrams)
        hits = np.flatnonzero(bigram_ids >= 0)
        keys = distinct(words.rows[hits] * len(self.known) + bigram_ids[hits])
        rows, bigram_ids = np.divmod(keys, max(len(self.known), 1))
        row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        overlap_counts = np.add.reduceat(
            self.holders[bigram_ids], row_starts, dtype=int
        )
        is_candidate = overlap_counts * self.size_ratio >= self.sizes

        notices = [[]] * len(texts)
        for index in np.flatnonzero(is_candidate.any(axis=1)):
            row, candidates = rows[row_starts[index]], np.flatnonzero(
                is_candidate[index]
            )
            matches = self._matches(
                texts[row].as_py(), [self.templates[i] for i in candidates]
            )
            notices[row] = _drop_overlapping_matches(matches)
        return pa.array(notices, pa.list_(pa.struct(_NOTICE_FIELDS)))

    def _matches(self, text: str, templates: list[tuple[str, set]]) -> Iterator[tuple]:
        """Yield ``(sort_key, notice)`` for each passage-template pair that meets the threshold."""
        boundaries = [
            0,
            *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text)),
            len(text),
        ]
        sentence_units, bigrams = _hash_bigrams(
            pa.array([text[start:end] for start, end in pairwise(boundaries)])
        )
        for first, last, licence, dice, template, _ in self._close(
            sentence_units, bigrams, templates
        ):
            start, end = boundaries[first], boundaries[last] + len(
                text[boundaries[last] : boundaries[last + 1]].rstrip()
            )
            yield (-dice, -len(template), 0, end - start), (licence, dice, start, end)

        # Start only at template bigrams: dropping any other leading bigram never lowers the score.
        allowed_starts = set(
            np.flatnonzero(self.known.get_indexer(bigrams) >= 0).tolist()
        )
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        word_units = sentence_units._replace(offsets=np.arange(len(spans) + 1))
        for first, last, licence, dice, template, passage in self._close(
            word_units, bigrams, templates, allowed_starts
        ):
            if not self._is_ambiguous(licence, template, passage & template):
                start, end = spans[first][0], spans[last][1]
                yield (-dice, -len(template), 1, end - start), (
                    licence,
                    dice,
                    start,
                    end,
                )

    def _close(
        self,
        units: Words,
        bigrams: np.ndarray,
        templates: list,
        allowed_starts: Container[int] | None = None,
    ) -> Iterator[tuple[int, int, str, float, set, set]]:
        """Yield each match's first and last unit, licence, Dice score, template and passage."""
        sizes = [len(template) for _, template in templates]
        max_bigrams = int(sizes[-1] * self.size_ratio)
        for first, last, passage in _iter_passages(
            units, bigrams, max_bigrams, allowed_starts
        ):
            lo = bisect_left(sizes, len(passage) / self.size_ratio)
            hi = bisect_right(sizes, len(passage) * self.size_ratio)
            for licence, template in templates[lo:hi]:
                dice = 2 * len(passage & template) / (len(passage) + len(template))
                if dice >= self.min_dice:
                    yield first, last, licence, dice, template, passage

    def _is_ambiguous(self, licence: str, template: set, overlap: set) -> bool:
        """Return True if no matched bigram distinguishes the template from another licence's.

        Templates that fully contain ``template`` are ignored.
        """
        other_templates = (
            bigrams
            for other_licence, bigrams in self.templates
            if other_licence != licence
        )
        return any(
            overlap <= other and not template <= other for other in other_templates
        )


def _iter_passages(
    units: Words,
    bigrams: np.ndarray,
    max_bigrams: int,
    allowed_starts: Container[int] | None,
) -> Iterator[tuple[int, int, set]]:
    """Yield ``(first, last, bigram_set)`` for spans with at most ``max_bigrams`` distinct bigrams.

    Units are sentences or words. Spans start at any unit, or only at ``allowed_starts`` if given.
    A span whose last unit adds no new bigram duplicates a shorter one and is skipped. The scan runs
    backwards and keeps bigrams ordered by next occurrence, so repeated text is never rescanned.
    """
    bigrams = bigrams.tolist()
    offsets = units.offsets.tolist()
    word_to_unit = units.rows.tolist()
    end_unit_by_bigram = OrderedDict()
    for first in np.flatnonzero(units.counts)[::-1].tolist():
        for pos in reversed(
            range(offsets[first], min(offsets[first + 1], len(bigrams)))
        ):
            end_unit_by_bigram[bigrams[pos]] = word_to_unit[pos + 1]
            end_unit_by_bigram.move_to_end(bigrams[pos], last=False)
        if allowed_starts is not None and first not in allowed_starts:
            continue
        passage = set()
        for last, new_bigrams in groupby(
            islice(end_unit_by_bigram, max_bigrams + 1), end_unit_by_bigram.get
        ):
            passage = passage.union(new_bigrams)
            if len(passage) <= max_bigrams:
                yield first, last, passage


def _drop_overlapping_matches(matches: Iterator[tuple]) -> list[tuple]:
    """Greedily select the best-ranked non-overlapping notices and return them in text order."""
    selected = []
    for _, (licence, dice, start, end) in sorted(matches):
        index = bisect_right(selected, start, key=lambda notice: notice[3])
        if index == len(selected) or end <= selected[index][2]:
            selected.insert(index, (licence, dice, start, end))
    return selected

"""Represent each text as a set of word shingles, hashed to 64 bits."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from coursemill.llm.batches import distinct, make_text_udf
from coursemill.llm.words import hash_ngrams, split_words


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over shingles of ``width`` words."""

    width: int = 5
    percent: int = 75

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        words = split_words(texts)
        padding = self.width - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        shingles = hash_ngrams(padded, self.width).view(np.int64)
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(words.counts - padding, words.counts > 0)
        return [
            distinct(shingles[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]

    def holds(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold, given the intersection size and the sum of the set sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def set_of(self, text_col: str) -> Column:
        """Return the shingle set of a text column as an array column."""

        def compute_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(self.sets(texts), pa.list_(pa.int64()))

        return make_text_udf(compute_shingles, "array<bigint>")(text_col)

    def links(self, left_col: str, right_col: str) -> Column:
        """Check whether two text columns meet the threshold, using their full shingle sets.

        Both texts must contain at least one word.
        """

        def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            pairs = map(
                np.concatenate,
                zip(self.sets(left_texts), self.sets(right_texts), strict=True),
            )
            matches = [
                self.holds(len(pair) - len(distinct(pair)), len(pair)) for pair in pairs
            ]
            return pa.array(matches, pa.bool_())

        return make_text_udf(is_similar, "boolean")(left_col, right_col)

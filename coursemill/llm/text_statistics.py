"""Language-independent, document-level statistics that distinguish prose from low-quality text."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from coursemill.llm.batches import distinct, make_text_udf, to_list_array
from coursemill.llm.words import Words, hash_ngrams, split_words, encode_utf8

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "short_words",
    "words_without_letters",
    "stutters",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
    "log_words",
    "log_word_length",
)
_HASH_BITS = np.uint64(40)


def text_statistics(text_col: Column | str) -> Column:
    """Compute the ``STATISTICS`` of a text as a float array, all zeros for null or empty text.

    Ratios are square-root transformed to spread out small values.
    """
    return make_text_udf(_compute_statistics, "array<float>")(text_col)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = split_words(texts, b"\n")
    row_ids, hashes = words.rows, words.hashes()
    lengths = pc.utf8_length(words.vocabulary.cast(pa.string())).to_numpy()[words.codes]
    has_letter = pc.match_substring_regex(words.vocabulary, r"[a-z\x80-\xff]")

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids[: len(values)], values, len(texts)) / np.maximum(
            words.counts, 1
        )

    ratios = [
        *_byte_class_ratios(texts).T,
        mean_per_text(lengths <= 3),
        mean_per_text(~has_letter.to_numpy(zero_copy_only=False)[words.codes]),
        mean_per_text((hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])),
        _repeated_ngram_ratio(words, hashes, 1),
        _repeated_ngram_ratio(words, hashes, 3),
        _repeated_ngram_ratio(lines, lines.hashes(), 1),
    ]
    columns = [
        *np.sqrt(ratios),
        np.log1p(words.counts),
        np.log1p(mean_per_text(lengths)),
    ]
    return to_list_array(np.column_stack(columns).astype(np.float32))


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = encode_utf8(texts)
    values = np.frombuffer(data, np.uint8)
    byte_counts = np.array(
        [
            np.bincount(values[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    class_counts = [
        byte_counts[:, list(chars.encode())].sum(1) for chars in _BYTE_CLASSES.values()
    ]
    return np.column_stack(class_counts) / np.maximum(np.diff(offsets), 1)[:, None]


def _repeated_ngram_ratio(words: Words, hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the fraction of each text's n-grams that duplicate an earlier one in the same text."""
    ngrams = hash_ngrams(hashes, n)
    row_ids = words.rows.astype(np.uint64)
    keys = row_ids[: len(ngrams)] << _HASH_BITS | ngrams >> (np.uint64(64) - _HASH_BITS)
    key_row_ids = (
        distinct(keys[row_ids[: len(ngrams)] == row_ids[n - 1 :]]) >> _HASH_BITS
    )
    total = np.maximum(words.counts - n + 1, 0)
    return (
        total - np.bincount(key_row_ids.astype(int), minlength=len(total))
    ) / np.maximum(total, 1)

"""Vectorized word tokenization. Only A-Z are lowercased; nulls are treated as empty strings."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters. Everything else counts as a word character.
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        terms = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64)[self.codes]


def encode_utf8(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 texts, each followed by ``terminator``, and their offsets."""
    values = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = pc.binary_join_element_wise(values, b"", terminator).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def find_word_bounds(data: bytes, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on runs of ASCII ``separators`` into UTF-8 encoded words."""
    data, text_offsets = encode_utf8(texts, separators[:1])
    starts, ends = find_word_bounds(data, separators)
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.translate(_LOWERCASE_TABLE, separators)),
    ]
    words = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    return left.view(np.uint64) * _HASH_MULTIPLIER + right.view(np.uint64)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        ngram_hashes = combine(ngram_hashes, hashes[offset : offset + num_ngrams])
    return ngram_hashes

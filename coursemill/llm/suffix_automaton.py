"""A generalised suffix automaton over the words of benchmark items.

Each state represents the word sequences that share the same end positions in the items. Its suffix
link points to the state of the longest suffix that also ends at other positions. A *window* is a
fixed-length word n-gram of an item, or the whole item if it is shorter. Each state contains at most
one window.
"""

from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from coursemill.llm.words import Words

ROOT, UNKNOWN = 0, -1
LANE_WORDS = 64


class Automaton(NamedTuple):
    """A suffix automaton stored as flat arrays. Fields from ``link`` on are indexed by state."""

    vocabulary: pa.Array
    edges: pd.Index
    targets: np.ndarray
    link: np.ndarray
    longest: np.ndarray
    window_words: np.ndarray
    shorter_window: np.ndarray
    items: pa.Array

    def windows(self, words: Words) -> np.ndarray:
        """Return the state of the longest window ending at each word, or ``ROOT`` if none does."""
        vocab_ids = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(UNKNOWN).to_numpy()
        )
        stream = np.insert(vocab_ids[words.codes], words.offsets[1:], UNKNOWN)
        state, match_len = self._longest_matches(stream)
        window_len = self.window_words[state]
        window_states = np.where(
            (window_len > 0) & (match_len >= window_len),
            state,
            self.shorter_window[state],
        )
        return np.delete(
            window_states, words.offsets[1:] + np.arange(len(words.counts))
        )

    def items_of(self, windows: np.ndarray) -> set[str]:
        """Return the ids of items with any of these windows, or with a suffix window of one."""
        item_ids = set()
        while len(windows := np.unique(windows[windows != ROOT])):
            item_ids.update(self.items.take(windows).flatten().unique().to_pylist())
            windows = self.shorter_window[windows]
        return item_ids - {None}

    def _longest_matches(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and match length after each word, exact up to the window length.

        The stream is split into lanes for vectorised matching. Each lane overlaps the preceding
        words by one window length, so windows that cross a lane boundary are still found.
        """
        overlap = int(self.window_words.max())
        n_lanes = -(-len(stream) // LANE_WORDS)
        padded = np.pad(stream, (overlap, LANE_WORDS), constant_values=UNKNOWN)
        history = np.zeros((2, overlap + LANE_WORDS, n_lanes), np.int64)
        state, match_len = np.zeros((2, n_lanes), np.int64)
        for step in range(overlap + LANE_WORDS):
            word = padded[step::LANE_WORDS][:n_lanes]
            in_vocab = word != UNKNOWN
            state = state * in_vocab
            match_len = match_len * in_vocab
            pending = np.flatnonzero(in_vocab)
            while len(pending):
                edge = self.edges.get_indexer(
                    state[pending] * len(self.vocabulary) + word[pending]
                )
                matched = pending[edge >= 0]
                pending = pending[edge < 0]
                state[matched] = self.targets[edge[edge >= 0]]
                match_len[matched] += 1
                state[pending] = self.link[state[pending]]
                match_len[pending] = self.longest[state[pending]]
            history[:, step] = state, match_len
        states, lengths = (
            values[overlap:].T.ravel()[: len(stream)] for values in history
        )
        return states, lengths


def build_automaton(
    words: Words, item_ids: list[str | None], window_size: int
) -> Automaton:
    """Build a suffix automaton over the items' words and mark the state of every window."""
    items = [words.codes[start:end].tolist() for start, end in pairwise(words.offsets)]
    builder = _AutomatonBuilder()
    for item in items:
        state = ROOT
        for word in item:
            state = builder.extend(state, word)

    window_words = np.zeros(len(builder.link), np.int32)
    item_ids_by_state = defaultdict(list)
    for item, item_id in zip(items, item_ids, strict=True):
        length = min(window_size, len(item))
        for state in builder.states_of_runs(item, length):
            window_words[state] = length
            item_ids_by_state[state].append(item_id)

    shorter_window = np.zeros(len(builder.link), np.int32)
    for state in np.argsort(builder.longest).tolist():
        parent = builder.link[state]
        shorter_window[state] = (
            parent if window_words[parent] else shorter_window[parent]
        )

    vocab_size = len(words.vocabulary)
    edges = (
        state * vocab_size + word
        for state, transitions in enumerate(builder.moves)
        for word in transitions
    )
    return Automaton(
        words.vocabulary,
        pd.Index(np.fromiter(edges, np.int64)),
        np.fromiter(
            (
                target
                for transitions in builder.moves
                for target in transitions.values()
            ),
            np.int32,
        ),
        np.array(builder.link, np.int32),
        np.array(builder.longest, np.int32),
        window_words,
        shorter_window,
        pa.array(
            map(item_ids_by_state.get, range(len(shorter_window))),
            pa.list_(pa.string()),
        ),
    )


class _AutomatonBuilder:
    """Builds a suffix automaton using the online construction of Blumer et al. (1985)."""

    def __init__(self):
        self.moves = [{}]
        self.link = [ROOT]
        self.longest = [0]

    def extend(self, last_state: int, word: int) -> int:
        """Append ``word`` to the item prefix at ``last_state`` and return the resulting state."""
        if word in self.moves[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add({}, ROOT, self.longest[last_state] + 1)
        state = last_state
        while word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if self.moves[state][word] != new_state:
            self.link[new_state] = self._exact_target(state, word)
        return new_state

    def states_of_runs(self, item: list[int], length: int) -> set[int]:
        """Return the states that contain the item's n-grams of ``length`` words."""
        ngram_states, state = set(), ROOT
        for count, word in enumerate(item, 1):
            state = self.moves[state][word]
            while self.longest[self.link[state]] >= length:
                state = self.link[state]
            if count >= length:
                ngram_states.add(state)
        return ngram_states

    def _add(self, transitions: dict, suffix_link: int, max_length: int) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1

    def _exact_target(self, state: int, word: int) -> int:
        """Return the transition target for ``word``, cloning it if it contains longer sequences."""
        target = self.moves[state][word]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self.link[target] = self._add(
            dict(self.moves[target]), self.link[target], length
        )
        while self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

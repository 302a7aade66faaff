"""Optimal subword segmentation using a Viterbi pass driven by an Aho-Corasick automaton.

The automaton scans a word's bytes once. At each position, its output links enumerate every piece
that ends there, and each piece relaxes the best score for that position. The tables are flat
arrays, so each step can be vectorized across thousands of words.
"""

import math
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import groupby

import numpy as np

# Piece IDs start at 1. This sentinel precedes a word's first piece and ends an output link chain.
NO_PIECE = 0

# Number of hash slots (a prime) for cached pair rule results. The table takes 16 MB.
_PAIR_SLOTS = 2_097_143
_PAIR_CACHE_SIZE = 20_000

PairRule = Callable[[int, int], bool]


class Lattice:
    """A segmentation lattice over distinct scored pieces, with an optional adjacency rule."""

    def __init__(
        self,
        pieces: Sequence[bytes],
        scores: Sequence[float],
        pair_rule: PairRule | None = None,
    ):
        self._moves, self._longest, self._output_links = _build_automaton(pieces)
        self._lengths = np.array([0, *map(len, pieces)])
        self._scores = np.array([0.0, *scores])
        self._rule = _CachedRule(pair_rule, len(pieces)) if pair_rule else None

    def best_paths(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Segment a batch of words, returning path boundary offsets and flattened piece IDs.

        A word that cannot be segmented gets an empty path. This takes one step per byte of the
        longest word, so it is best suited to many short words.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # The separator byte before each word represents its empty prefix.
        text = np.frombuffer(b"\0" + b"\0".join(words), np.uint8)
        ends = np.cumsum(sizes + 1) - 1
        best = np.full(len(text), -np.inf)
        last = np.full(len(text), NO_PIECE)
        best[ends - sizes] = 0.0

        positions = (ends - sizes)[np.argsort(-sizes, kind="stable")]
        states = np.zeros_like(positions)
        for n_active in len(words) - np.cumsum(np.bincount(sizes)):
            positions = positions[:n_active] + 1
            states = self._moves[states[:n_active], text[positions]]
            self._relax(best, last, positions, self._longest[states])

        on_path = np.zeros(len(text), bool)
        positions = ends
        while len(positions := positions[last[positions] != NO_PIECE]):
            on_path[positions] = True
            positions = positions - self._lengths[last[positions]]
        return np.append(0, np.cumsum(on_path)[ends]), last[on_path]

    def best_path(self, word: bytes) -> list[int]:
        """Segment one word like `best_paths`, at a per-byte cost independent of word length."""
        tables = (
            self._moves,
            self._longest,
            self._output_links,
            self._lengths,
            self._scores,
        )
        transitions, longest, output_links, lengths, scores = map(memoryview, tables)
        best = [0.0] + [-math.inf] * len(word)
        last = [NO_PIECE] * (len(word) + 1)
        state, rule = 0, self._rule
        for end, byte in enumerate(word, 1):
            state = transitions[state, byte]
            piece = longest[state]
            while piece != NO_PIECE:
                start = end - lengths[piece]
                score = best[start] + scores[piece]
                if score > best[end] and (not rule or rule.admits(last[start], piece)):
                    best[end], last[end] = score, piece
                piece = output_links[piece]

        path, end = [], len(word)
        while last[end] != NO_PIECE:
            path.append(last[end])
            end -= lengths[last[end]]
        return path[::-1]

    def _relax(
        self, best: np.ndarray, last: np.ndarray, ends: np.ndarray, pieces: np.ndarray
    ) -> None:
        """Relax each position in `ends` with its piece and every piece along its output links."""
        while len(active := np.flatnonzero(pieces)):
            ends, pieces = ends[active], pieces[active]
            starts = ends - self._lengths[pieces]
            scores = best[starts] + self._scores[pieces]
            improved = np.flatnonzero(scores > best[ends])
            if self._rule:
                improved = improved[
                    self._rule.admits_each(last[starts[improved]], pieces[improved])
                ]
            improved_ends = ends[improved]
            best[improved_ends], last[improved_ends] = (
                scores[improved],
                pieces[improved],
            )
            pieces = self._output_links[pieces]


class _CachedRule:
    """A predicate on pairs of pieces, with recent results stored in a fixed-size cache."""

    def __init__(self, rule: PairRule, n_pieces: int):
        self.admits = lru_cache(_PAIR_CACHE_SIZE)(rule)
        self._radix = n_pieces + 1
        # Each slot stores an encoded pair, with the rule's result in the lowest bit.
        self._slots = np.zeros(_PAIR_SLOTS, np.int64)

    def admits_each(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        pairs = before * self._radix + pieces
        slots = pairs % len(self._slots)
        entries = self._slots[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            results = map(self.admits, before[misses].tolist(), pieces[misses].tolist())
            entries[misses] = pairs[misses] << 1 | np.fromiter(results, bool)
            self._slots[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)


def _build_automaton(
    pieces: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the transition table, each state's longest match and each piece's output link.

    A state is a prefix of some piece. An output link points to the longest piece that is a proper
    suffix. Failure links are precomputed into the transition table, which takes about 30 MB for
    32,000 pieces.
    """
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces, 1)}
    prefixes = sorted(
        {piece[: end + 1] for piece in pieces for end in range(len(piece))}, key=len
    )
    states = {prefix: state for state, prefix in enumerate([b"", *prefixes])}
    transitions = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
    longest = np.full(len(states), NO_PIECE)
    output_links = np.full(len(pieces) + 1, NO_PIECE)
    for _, level in groupby(prefixes, len):
        rows = [
            (states[p], states[p[:-1]], p[-1], piece_ids.get(p, NO_PIECE))
            for p in level
        ]
        state, parent, byte, piece = np.array(rows).T
        failure = transitions[parent, byte]
        transitions[parent, byte] = state
        transitions[state] = transitions[failure]
        is_piece = piece != NO_PIECE
        longest[state] = np.where(is_piece, piece, longest[failure])
        output_links[piece[is_piece]] = longest[failure[is_piece]]
    return transitions, longest, output_links

"""Tests comparing the automaton's Viterbi search with brute-force word segmentation."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ladderlog.llm import lattice
from ladderlog.llm.lattice import Lattice

PIECES = st.text("abé", min_size=1, max_size=4).map(str.encode)
WORDS = st.text("abé\0", max_size=9).map(str.encode)


def enumerate_segmentations(word: bytes, pieces: list[bytes]) -> Iterator[list[bytes]]:
    if not word:
        yield []
    for piece in filter(word.startswith, pieces):
        yield from (
            [piece, *rest]
            for rest in enumerate_segmentations(word[len(piece) :], pieces)
        )


def get_search_paths(piece_lattice: Lattice, words: list[bytes]) -> list[list[int]]:
    offsets, piece_ids = piece_lattice.best_paths(words)
    return [piece_ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(PIECES, st.integers(-9, 0), min_size=3), st.lists(WORDS))
def test_best_path_is_highest_scoring_segmentation(scores, words):
    pieces = list(scores)
    piece_lattice = Lattice(pieces, list(scores.values()))
    for word, path in zip(words, get_search_paths(piece_lattice, words), strict=True):
        assert path == piece_lattice.best_path(word)
        segmentation = [pieces[piece_id - 1] for piece_id in path]
        candidate_scores = [
            sum(map(scores.get, candidate))
            for candidate in enumerate_segmentations(word, pieces)
        ]
        assert b"".join(segmentation) == (word if candidate_scores else b"")
        assert sum(map(scores.get, segmentation)) == max(candidate_scores, default=0)


def test_pair_cache_collisions_do_not_change_results(monkeypatch):
    monkeypatch.setattr(lattice, "_PAIR_SLOTS", 3)
    piece_lattice = Lattice(
        [b"a", b"b", b"ab", b"ba"], [-2, -2, -1, -1], lambda left, right: left != right
    )
    rng = np.random.default_rng(0)
    words = [b"".join(rng.choice([b"a", b"b"], 7)) for _ in range(200)]
    paths = get_search_paths(piece_lattice, words)
    assert paths == [piece_lattice.best_path(word) for word in words]
    assert any(paths) and all(
        left != right for path in paths for left, right in pairwise(path)
    )

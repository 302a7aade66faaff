"""Per-class Zstandard dictionaries for compression-based binary text classification.

Zstandard's built-in trainer selects content that is frequent in a class. That is nearly identical
for both classes, so sampling noise outweighs the few discriminative words. Instead, each dictionary
here contains the word stems that are far more frequent in its class than in the other. Both also
contain the substrings of those stems that the classes share, so neutral text compresses to the
same length with either.
"""

import heapq
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import zstandard
from ahocorasick import Automaton

WINDOW_BYTES = 128

_MIN_MATCH_BYTES = 5
_MAX_STEM_BYTES = 24
_MAX_STEMS = 2_000
# A stem must pass both thresholds: the frequency ratio between classes and the G-test statistic.
_MIN_RATIO = 4.5
_MIN_SIGNIFICANCE = 20.0
_SKETCH_SIZE = 8
# Minimum saving, in bytes, that is distinguishable from rounding noise in compressed lengths.
_MARGIN = 4

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_WINDOW_PATTERN = re.compile(
    rb"\S.{0,%d}(?= |$)|\S{1,%d}" % (WINDOW_BYTES - 1, WINDOW_BYTES)
)
# Zstandard stores a block uncompressed unless it saves several bytes, and skips matching in the
# last eight. A repeated-byte prefix and trailing padding make every match affect the length.
_FRAME = b"\1" * 24 + b" %b " + bytes(range(14, 22))
_GAP = b"\0" * 8


@dataclass(frozen=True)
class DictionaryPair:
    """Raw contents of the toxic and ordinary compression dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(cls, toxic_texts: Iterable[str], ordinary_texts: Iterable[str]) -> Self:
        toxic_word_counts = _count_document_frequencies(toxic_texts)
        ordinary_word_counts = _count_document_frequencies(ordinary_texts)
        toxic_freqs = _FragmentFrequencies.of_stems(toxic_word_counts)
        ordinary_freqs = _FragmentFrequencies.of_stems(ordinary_word_counts)
        toxic_stems = toxic_freqs.telling_stems(ordinary_freqs)
        ordinary_stems = ordinary_freqs.telling_stems(toxic_freqs)
        shared_substrings = [
            *_find_shared_substrings(
                toxic_stems, toxic_word_counts, ordinary_word_counts
            ),
            *_find_shared_substrings(
                ordinary_stems, ordinary_word_counts, toxic_word_counts
            ),
        ]
        # Zstandard only tries the last entry with a given prefix, so the full stem must come last.
        stem_prefixes = {
            stem[:_MIN_MATCH_BYTES] for stem in [*toxic_stems, *ordinary_stems]
        }
        before_stems = [
            substring
            for substring in shared_substrings
            if substring[:_MIN_MATCH_BYTES] in stem_prefixes
        ]
        after_stems = [
            substring
            for substring in shared_substrings
            if substring[:_MIN_MATCH_BYTES] not in stem_prefixes
        ]
        return cls(
            toxic=b"\0".join([_GAP, *before_stems, *toxic_stems, *after_stems, _GAP]),
            ordinary=b"\0".join(
                [_GAP, *before_stems, *ordinary_stems, *after_stems, _GAP]
            ),
        )


class WindowCompressor:
    """Compresses text windows with both dictionaries. Picklable only before its first use."""

    def __init__(self, dictionaries: DictionaryPair):
        self._contents = [dictionaries.toxic, dictionaries.ordinary]
        self._compressors = []

    def savings(self, text: str) -> list[int]:
        """Return ordinary minus toxic compressed size, in bytes, for each word-aligned window."""
        if not self._compressors:
            self._compressors = [
                _build_compressor(content).compress for content in self._contents
            ]
        compress_toxic, compress_ordinary = self._compressors
        frames = map(_FRAME.__mod__, _WINDOW_PATTERN.findall(_normalize_text(text)))
        return [
            len(compress_ordinary(frame)) - len(compress_toxic(frame))
            for frame in frames
        ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # A target length disables literal compression in the fast strategy, so only matches save bytes.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=_MIN_MATCH_BYTES,
        hash_log=16,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_text(text: str) -> bytes:
    return text.lower().encode().translate(_PUNCTUATION_TO_SPACE)


def _count_document_frequencies(texts: Iterable[str]) -> Counter[bytes]:
    """Count the number of texts containing each word.

    Near-duplicates count once; otherwise all of their words would appear discriminative.
    """
    counts, seen_hashes = Counter(), set()
    for text in texts:
        words = _normalize_text(text).split()
        shingles = map(b" ".join, zip(words, words[1:], words[2:], words[3:]))
        sketch = set(heapq.nsmallest(_SKETCH_SIZE, set(map(zlib.crc32, shingles))))
        if not sketch or 2 * len(sketch & seen_hashes) < len(sketch):
            counts.update(set(words))
        seen_hashes |= sketch
    return Counter({b" %b " % word: count for word, count in counts.items()})


@dataclass(frozen=True)
class _FragmentFrequencies:
    """Fragment counts for one class, with its total word count in `words`."""

    fragments: Counter[bytes]
    words: int

    @classmethod
    def of_stems(cls, word_counts: Counter[bytes]) -> Self:
        stem_counts = Counter()
        for word, count in word_counts.items():
            for stem in _get_stems(word):
                stem_counts[stem] += count
        return cls(stem_counts, word_counts.total())

    @classmethod
    def of_parts(cls, automaton: Automaton, word_counts: Counter[bytes]) -> Self:
        substring_counts = Counter()
        for word, count in word_counts.items():
            for _, substring in automaton.iter(word.decode("latin-1")):
                substring_counts[substring] += count
        return cls(substring_counts, word_counts.total())

    def favours(self, fragment: bytes, other: Self) -> bool:
        count = self.fragments[fragment]
        other_count = other.fragments[fragment]
        return count * other.words > _MIN_RATIO * other_count * self.words

    def significance(self, fragment: bytes, other: Self) -> float:
        pooled_rate = (self.fragments[fragment] + other.fragments[fragment]) / (
            self.words + other.words
        )
        class_counts = (
            (freqs.fragments[fragment], pooled_rate * freqs.words)
            for freqs in (self, other)
        )
        return 2 * sum(
            observed * math.log(observed / expected)
            for observed, expected in class_counts
            if observed
        )

    def telling_stems(self, other: Self) -> list[bytes]:
        """Select the most discriminative stems, such that none is a prefix of another."""
        frequent_stems = (stem for stem, count in self.fragments.items() if count > 2)
        candidates = (stem for stem in frequent_stems if self.favours(stem, other))
        ranked = sorted((self.significance(stem, other), stem) for stem in candidates)
        selected, selected_prefixes = {}, set()
        for significance, stem in reversed(ranked):
            if significance < _MIN_SIGNIFICANCE or len(selected) == _MAX_STEMS:
                break
            if stem not in selected_prefixes and selected.keys().isdisjoint(
                _get_stems(stem)
            ):
                selected[stem] = self._extended(stem)
                selected_prefixes.update(_get_stems(stem))
        return list(selected.values())

    def _extended(self, stem: bytes) -> bytes:
        """Extend a stem with the bytes that almost always follow it; longer matches save more."""
        min_count = 0.9 * self.fragments[stem]
        while True:
            extensions = (stem + bytes([byte]) for byte in range(256))
            best_extension = max(extensions, key=self.fragments.__getitem__)
            if self.fragments[best_extension] < min_count:
                return stem
            stem = best_extension


def _get_stems(word: bytes) -> list[bytes]:
    return [
        word[:end]
        for end in range(_MIN_MATCH_BYTES, min(len(word), _MAX_STEM_BYTES) + 1)
    ]


def _find_shared_substrings(
    stems: list[bytes], word_counts: Counter[bytes], other_word_counts: Counter[bytes]
) -> list[bytes]:
    """Return the longest substrings of a class's stems that also occur in the other class."""
    if not stems:
        return []
    automaton = Automaton()
    for stem in stems:
        for substring in _get_substrings(stem):
            automaton.add_word(substring.decode("latin-1"), substring)
    automaton.make_automaton()
    freqs = _FragmentFrequencies.of_parts(automaton, word_counts)
    other_freqs = _FragmentFrequencies.of_parts(automaton, other_word_counts)

    # Sharing most of a stem leaves it little to save, so exclude long, discriminative substrings.
    long_substrings = {
        substring
        for stem in stems
        for substring in _get_substrings(stem)
        if len(substring) > len(stem) - _MARGIN
    }
    shared_substrings, covered = [], set()
    for substring in sorted(
        other_freqs.fragments, key=lambda substring: (-len(substring), substring)
    ):
        if substring not in covered and not (
            substring in long_substrings and freqs.favours(substring, other_freqs)
        ):
            shared_substrings.append(substring)
            covered.update(_get_substrings(substring))
    return shared_substrings


def _get_substrings(stem: bytes) -> list[bytes]:
    return [
        substring
        for start in range(len(stem))
        for substring in _get_stems(stem[start:])
    ]

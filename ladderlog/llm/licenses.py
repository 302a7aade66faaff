"""Detect short license notices, using fuzzy matching to tolerate typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so any occurrence must contain at least one
seed exactly. A single automaton finds the seeds of all notices in one pass over the text, and only
the words around a seed are verified with the `regex` library's expensive fuzzy matching.

Notices and texts are normalized to words joined by single spaces, with ASCII letters lowercased, so
line breaks, comment markers and punctuation inside a notice do not count as edits.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise, product
from typing import NamedTuple

import regex
from ahocorasick import Automaton
from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderlog.functions import ColumnOrName
from ladderlog.llm.columns import map_texts

SCAN_TYPE = (
    "struct<n_words bigint, matches array<struct<"
    "label string, phrase string, word bigint, start bigint, end bigint, edits int>>>"
)

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 32 for byte in range(256)
).lower()


def _split_normalized_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True, order=True)
class Notice:
    """A license label and its search phrase, given as lowercase words with single spaces."""

    label: str
    phrase: str

    def __post_init__(self) -> None:
        if not self.phrase or self.phrase.encode() != b" ".join(
            _split_normalized_words(self.phrase)
        ):
            raise ValueError(
                f"{self.phrase!r} is not lower-case words with single spaces"
            )

    @property
    def max_edits(self) -> int:
        """Allowed edit distance: at most 4, and 0 for short phrases to avoid false positives."""
        return min(max(len(self.phrase) - 5, 0) // 7, 4)

    def seeds(self) -> Iterator[tuple[int, str]]:
        """Split the phrase into `(offset, seed)` pairs."""
        n_seeds = self.max_edits + 1
        boundaries = (len(self.phrase) * i // n_seeds for i in range(n_seeds + 1))
        return ((start, self.phrase[start:end]) for start, end in pairwise(boundaries))


# The three broad license families counted in every report.
CORE_NOTICES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
# Names and standard phrases of common public licenses.
NOTICES = (
    *CORE_NOTICES,
    Notice("agpl", "affero general public license"),
    Notice("apache", "apache license"),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("cc-by", "creative commons attribution"),
    Notice("cc-by-nc", "attribution noncommercial"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "attribution sharealike"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0"),
    Notice("epl", "eclipse public license"),
    Notice("gfdl", "gnu free documentation license"),
    Notice("lgpl", "lesser general public license"),
    Notice("mit", "mit licence"),
    Notice("mit", "mit license"),
    Notice("mit", "permission is hereby granted free of charge"),
    Notice("mpl", "mozilla public license"),
    Notice("public-domain", "released into the public domain"),
    Notice("reserved", "alle rechte vorbehalten"),
    Notice("reserved", "todos los derechos reservados"),
    Notice("reserved", "tous droits réservés"),
)


def scan_licenses(text: ColumnOrName, notices: Sequence[Notice] = NOTICES) -> Column:
    """Scan the full text and return a struct of `n_words` and `matches`, ordered by position.

    Null and empty texts have no words or matches. A match spans whole words and contains the index
    of its first `word`, its `start` and exclusive `end` as code point offsets into the original
    text (all zero-based), and its number of `edits`. Every exact match is reported. A fuzzy match
    is dropped if it overlaps a better or earlier match of the same notice.
    """
    return map_texts(text, NoticeScanner(notices).scan, SCAN_TYPE)


def format_labels(matches: Column) -> Column:
    """Return the distinct labels of the matches as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def confidence(matches: Column) -> Column:
    """Return the highest match similarity (1 - edits / phrase length), or 0 if nothing matched."""
    similarities = F.transform(
        matches, lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    return F.coalesce(F.array_max(similarities), F.lit(0.0))


class _Match(NamedTuple):
    """A verified match span in the normalized text."""

    start: int
    end: int
    edits: int
    notice: Notice


class NoticeScanner:
    """Finds license notices in a single text."""

    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("there are no notices to search for")
        self._seeds = Automaton()
        self._verifiers = {}
        for notice in set(notices):
            for offset, seed in notice.seeds():
                entries = self._seeds.get(seed, [])
                self._seeds.add_word(seed, [*entries, (notice, offset + len(seed))])
            self._verifiers[notice] = [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
        self._seeds.make_automaton()

    def __reduce__(self) -> tuple:
        return NoticeScanner, (list(self._verifiers),)

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        words = _split_normalized_words(text)
        normalized = f" {b' '.join(words).decode()} "
        return len(words), _map_to_original_offsets(
            _remove_overlaps(self._hits(normalized)), normalized, text
        )

    def _hits(self, normalized: str) -> Iterator[_Match]:
        alignments = {
            (notice, last_index + 1 - seed_end)
            for last_index, entries in self._seeds.iter(normalized)
            for notice, seed_end in entries
        }
        candidates = {
            (notice, left_space + 1, right_space)
            for notice, start in alignments
            for left_space, right_space in product(
                _find_nearby_spaces(normalized, start - 1, notice.max_edits),
                _find_nearby_spaces(
                    normalized, start + len(notice.phrase), notice.max_edits
                ),
            )
        }
        for notice, start, end in candidates:
            for edits, verifier in enumerate(self._verifiers[notice]):
                if verifier.fullmatch(normalized[start:end]):
                    yield _Match(start, end, edits, notice)
                    break


def _find_nearby_spaces(normalized: str, position: int, radius: int) -> list[int]:
    window = range(
        max(position - radius, 0), min(position + radius + 1, len(normalized))
    )
    return [i for i in window if normalized[i] == " "]


def _remove_overlaps(matches: Iterator[_Match]) -> list[_Match]:
    selected, covered_by_notice = [], {}
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        covered = covered_by_notice.setdefault(match.notice, set())
        if match.edits == 0 or covered.isdisjoint(range(match.start, match.end)):
            selected.append(match)
            covered.update(range(match.start, match.end))
    return sorted(selected)


def _map_to_original_offsets(
    matches: list[_Match], normalized: str, text: str
) -> list[tuple]:
    """Map matches, which must be sorted by start, to offsets in the original text in one pass."""
    results = []
    word_index, normalized_pos, text_pos = 0, 1, 0
    for match in matches:
        n_skipped = normalized.count(" ", normalized_pos, match.start)
        n_words = normalized.count(" ", match.start, match.end) + 1
        words = list(
            islice(
                _WORD_PATTERN.finditer(text, text_pos), n_skipped, n_skipped + n_words
            )
        )
        word_index = word_index + n_skipped
        normalized_pos = match.start
        text_pos = words[0].start()
        label = match.notice.label
        phrase = match.notice.phrase
        results.append(
            (label, phrase, word_index, text_pos, words[-1].end(), match.edits)
        )
    return results

"""Tests comparing the license notice scanner with naive word matching and edit distance."""

import random
import re
from itertools import combinations

import pytest

from ladderlog.llm import queries
from ladderlog.llm.licenses import (
    CORE_NOTICES,
    NOTICES,
    Notice,
    NoticeScanner,
    scan_licenses,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    evaluate,
    prose,
    stored,
)

SCANNER = NoticeScanner(NOTICES)


def scan_notices(text: str) -> list[tuple[str, str, int]]:
    return [
        (label, text[start:end], edits)
        for label, _, _, start, end, edits in SCANNER.scan(text)[1]
    ]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_spans_use_original_text_offsets():
    text = "😀 é (CC-BY-NC)\n * ALL rights\n * reserved! GNU Genral Public Licence"
    assert scan_notices(text) == [
        ("cc-by", "CC-BY", 0),
        ("cc-by-nc", "CC-BY-NC", 0),
        ("reserved", "ALL rights\n * reserved", 0),
        ("gpl", "Genral Public Licence", 2),
    ]


@pytest.mark.parametrize(
    "text", ["acc by", "cc bye", "cc\xa0by", "submit license", "all lights"]
)
def test_no_false_positives_on_similar_phrases(text):
    assert scan_notices(text) == []


@pytest.mark.parametrize("notice", NOTICES[:7], ids=lambda notice: notice.phrase)
def test_fuzzy_matching_respects_max_edits(notice):
    rng = random.Random(1)
    scanner = NoticeScanner([notice])
    for _ in range(40):
        mutated = list(notice.phrase)
        for _ in range(rng.randint(0, notice.max_edits + 1)):
            pos = rng.randrange(len(mutated) + 1)
            mutated[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "é", " "])
        words = f"so a {''.join(mutated)} it is".split()
        ngrams = (
            " ".join(words[a:b]) for a, b in combinations(range(len(words) + 1), 2)
        )
        min_distance = min(edit_distance(notice.phrase, ngram) for ngram in ngrams)
        edits = [match[-1] for match in scanner.scan(" ".join(words))[1]]
        assert edits == ([min_distance] if min_distance <= notice.max_edits else [])


def test_rejects_unnormalized_notice_phrase():
    with pytest.raises(ValueError, match="lower-case"):
        Notice("mit", "MIT License")


def test_handles_empty_input(spark):
    assert evaluate(spark, scan_licenses, []) == []


def test_license_notices_query_counts_exact_core_matches(spark, season_dir, tmp_path):
    texts = [row["text"] for row in stored(season_dir, "documents")] + EDGE_CASE_TEXTS
    texts += ["cc cc by cc by by " * 5_000, f"{prose(1, 200_000)} all_rights_reserved"]
    texts += [
        "\u212acc by general public licenses, general public license",
        "Apache Licence",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = collect_by_id(queries.license_notices(spark, str(tmp_path)))

    for doc_id, text in enumerate(texts):
        lowercased = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        matches = [
            (pos, notice.label)
            for notice in CORE_NOTICES
            for phrase in [notice.phrase.split()]
            for pos in range(len(words))
            if words[pos : pos + len(phrase)] == phrase
        ]
        starts = [pos for pos, _ in matches]
        labels = {label for _, label in matches}
        row = result[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(",")) and (row["score"] > 0) == bool(
            row["labels"]
        )
    assert (row["labels"], row["score"], row["spans"]) == (
        "apache",
        1 - 1 / 14,
        "apache:0:14",
    )

"""Test quality metrics against a Python reference, and policies against hand-built metrics."""

import random
import re
from collections import Counter

from ladderlog.llm import queries
from ladderlog.llm.__main__ import main
from ladderlog.llm.quality import (
    POLICIES,
    Rule,
    apply_policy,
    build_quality_metrics,
    rule_ablations,
    persist_quality_metrics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def reference_quality_metrics(text: str) -> dict[str, int]:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def test_quality_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "é\t", " \n"], k=n)) for n in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "<a> #* " * 50_000,
        prose(1, 100_000) + prose(1, 20),
    ]
    metrics_df = build_quality_metrics(
        with_conflicting_columns(documents(spark, texts))
    )
    result = collect_by_id(metrics_df)
    for doc_id, text in enumerate(texts):
        assert reference_quality_metrics(text or "").items() <= result[doc_id].items()


def test_each_rule_violation_sets_its_failure_bit(spark):
    # Synthetic text, modified to violate one rule at a time.
    clean = prose(1, 100)
    text_by_rule = {
        Rule(0): clean,
        Rule.TOO_SHORT: prose(1, 19),
        Rule.REPEATED_PASSAGES: " ".join(clean.split() * 2),
        Rule.REPEATED_LINES: "\nmore\n".join(clean.split()),
        Rule.SYMBOLS: clean.replace(" ", "# "),
        Rule.SHOUTING: clean.upper(),
        Rule.WORD_LENGTH: " ".join(word * 4 for word in clean.split()),
        Rule.FEW_LETTERS: " ".join(map(str, range(1_000, 1_100))),
        Rule.POOR_VOCABULARY: " ".join(
            random.Random(1).choices(clean.split()[:9], k=100)
        ),
    }
    metrics_df = build_quality_metrics(documents(spark, text_by_rule.values()))
    assert collect_sorted_rows(metrics_df, "doc_id", "failures") == list(
        enumerate(text_by_rule)
    )


def test_policies_and_ablations_require_only_quality_metrics(spark):
    lines = Rule.REPEATED_LINES
    length = Rule.WORD_LENGTH
    symbols = Rule.SYMBOLS
    failure_masks = [
        0,
        Rule.TOO_SHORT,
        symbols,
        symbols | Rule.SHOUTING,
        lines,
        lines | length,
    ]
    rows = [(i, int(failures), 10**i) for i, failures in enumerate(failure_masks)]
    metrics_df = make_df(spark, "doc_id bigint, failures bigint, n_words bigint", rows)
    kept_ids = [
        collect_sorted_rows(apply_policy(metrics_df, policy).filter("kept"), "doc_id")
        for policy in POLICIES
    ]
    assert kept_ids == [[(0,), (2,), (3,), (4,), (5,)], [(0,), (4,)]]

    assert collect_sorted_rows(
        rule_ablations(metrics_df).filter("policy_version = 2 AND failing > 0")
    ) == [
        (2, "repeated_lines", 2, 1, 100_000, 0),
        (2, "shouting", 1, 0, 0, Rule.SYMBOLS),
        (2, "symbols", 2, 1, 100, 0),
        (2, "too_short", 1, 1, 10, 0),
        (2, "word_length", 1, 1, 100_000, lines),
    ]


def test_policies_and_ablations_handle_empty_metrics(spark, tmp_path):
    metrics_df = persist_quality_metrics(documents(spark, []), str(tmp_path / "ledger"))
    assert apply_policy(metrics_df).isEmpty() and rule_ablations(metrics_df).isEmpty()


def test_texts_are_tokenized_once_in_the_jvm(spark, small_dir):
    plan = get_executed_plan(
        build_quality_metrics(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1


def test_quality_verdicts_match_labels(spark, season_dir):
    result = collect_by_id(queries.quality_verdicts(spark, season_dir))
    for row in result.values():
        failed = (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert row["base_failed"] == failed and not (failed and row["kept"])
    labelled_rows = [
        (result[row["doc_id"]], row["quality"]) for row in stored(season_dir, "labels")
    ]
    matches = [
        row["kept"] == quality
        for row, quality in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_cli_writes_rule_ablations(spark, small_dir, tmp_path):
    main(["quality_rule_ablations", small_dir, str(tmp_path / "ablations")])
    assert spark.read.parquet(str(tmp_path / "ablations")).count() == len(
        POLICIES
    ) * len(Rule)

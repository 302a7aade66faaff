"""Document quality rules stored as a bitmask, using only built-in Spark functions.

The text is scanned once, without a shuffle. For each document, the metrics table stores its metrics
and one bit per failed rule. Filtering only needs bitmask operations, so applying a new policy or
running a rule ablation reads the metrics table without rescanning the text.
"""

from dataclasses import dataclass
from enum import IntFlag
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlog.llm.columns import WORD_PATTERN, let, null_to_empty, split_words

# Sliding window size, in words, for repetition detection. Must be a power of two.
WINDOW_WORDS = 8


class Rule(IntFlag):
    """Bit flags for the quality rules. The values are persisted, so new rules must use new bits."""

    TOO_SHORT = 1 << 0
    REPEATED_PASSAGES = 1 << 1
    REPEATED_LINES = 1 << 2
    SYMBOLS = 1 << 3
    SHOUTING = 1 << 4
    WORD_LENGTH = 1 << 5
    FEW_LETTERS = 1 << 6
    POOR_VOCABULARY = 1 << 7


# SQL predicates over the metric columns, true when a document fails the rule.
FAILURE_CONDITIONS = {
    Rule.TOO_SHORT: "n_words < 20",
    Rule.REPEATED_PASSAGES: "100 * n_repeat_words > 30 * n_words",
    Rule.REPEATED_LINES: "100 * n_dup_lines > 40 * n_lines",
    Rule.SYMBOLS: "100 * n_symbols > 20 * n_words",
    Rule.SHOUTING: "100 * n_capitals > 60 * n_letters",
    Rule.WORD_LENGTH: "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    Rule.FEW_LETTERS: "100 * n_letters < 60 * word_chars",
    # Vocabulary size grows roughly with the square root of the text length.
    Rule.POOR_VOCABULARY: "n_distinct_words * n_distinct_words < 4 * n_words",
}

# Every policy rejects documents that fail any of these rules.
CORE_RULES = Rule.TOO_SHORT | Rule.REPEATED_PASSAGES


@dataclass(frozen=True)
class Policy:
    """Keep documents that fail no core or `fatal` rule and at most `tolerated` `warning` rules."""

    version: int
    fatal: Rule = Rule(0)
    warning: Rule = Rule(0)
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        warning_count = F.bit_count(failures.bitwiseAND(int(self.warning)))
        return ~fails_any(failures, CORE_RULES | self.fatal) & (
            warning_count <= self.tolerated
        )


# Published versions must not change, so that earlier filtering results stay reproducible.
POLICIES = (
    Policy(version=1),
    Policy(
        version=2,
        fatal=Rule.SYMBOLS | Rule.SHOUTING | Rule.POOR_VOCABULARY,
        warning=Rule.REPEATED_LINES | Rule.WORD_LENGTH | Rule.FEW_LETTERS,
        tolerated=1,
    ),
)
CURRENT_POLICY = POLICIES[-1]


def fails_any(failures: Column, rules: Rule) -> Column:
    return failures.bitwiseAND(int(rules)) != 0


def build_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, metrics for its full `text`, and a `failures` bitmask.

    Null text is treated as empty: all metrics are zero and it fails `TOO_SHORT`. `n_dup_lines`
    counts lines that contain a word and duplicate an earlier line. `n_repeat_words` counts words
    covered by any window that occurs more than once, including its first occurrence.
    """
    text = null_to_empty("text")
    tokenized_df = docs.select(
        "doc_id",
        text.alias("text"),
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    word_chars = F.length(F.array_join("words", ""))
    metric_exprs = {
        "n_words": F.size("words"),
        "word_chars": word_chars,
        "n_symbols": _count_characters(r"[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(
            _build_word_windows(F.col("words")), _count_repeated_words
        ),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_letters": word_chars - _count_characters(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
        "n_capitals": _count_characters(r"\p{Lu}"),
    }
    metrics_df = tokenized_df.select(
        "doc_id",
        *(expr.cast("long").alias(name) for name, expr in metric_exprs.items()),
    )
    failure_bits = (
        F.expr(condition).cast("long") * int(rule)
        for rule, condition in FAILURE_CONDITIONS.items()
    )
    return metrics_df.withColumn(
        "failures", reduce(lambda left, right: left.bitwiseOR(right), failure_bits)
    )


def persist_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write the quality metrics for `docs` to a new Parquet directory and read them back."""
    metrics_df = build_quality_metrics(docs)
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(metrics_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add a `kept` flag and the `policy_version` that determined it."""
    policy_columns = {
        "kept": policy.keeps(F.col("failures")),
        "policy_version": F.lit(policy.version),
    }
    return metrics_df.withColumns(policy_columns)


def rule_ablations(
    metrics_df: DataFrame, policies: tuple[Policy, ...] = POLICIES
) -> DataFrame:
    """Measure the effect of disabling each rule under each policy. Empty input returns no rows.

    `failing` counts documents that fail the rule. `rescued` and `rescued_words` count the
    additional documents and words that would be kept without it. `always_with` is the bitmask of
    the other rules that every failing document also fails.
    """
    # At most one row per combination of failed rules, regardless of input size.
    failure_counts_df = metrics_df.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failures = F.col("failures")

    def ablate_rule(rule: Rule, policy: Policy) -> Column:
        other_failures = failures.bitwiseAND(~int(rule))
        return F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name.lower()).alias("rule"),
            fails_any(failures, rule).alias("fails"),
            (policy.keeps(other_failures) & ~policy.keeps(failures)).alias("decides"),
            other_failures.alias("others"),
        )

    def sum_if(value_col: str, condition_col: str) -> Column:
        return F.sum(F.when(F.col(condition_col), F.col(value_col)).otherwise(0))

    ablations = F.array(
        *(ablate_rule(rule, policy) for policy in policies for rule in Rule)
    )
    return (
        failure_counts_df.select("documents", "words", F.inline(ablations))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("documents", "fails").alias("failing"),
            sum_if("documents", "decides").alias("rescued"),
            sum_if("words", "decides").alias("rescued_words"),
            F.bit_and(F.when(F.col("fails"), F.col("others"))).alias("always_with"),
        )
    )


def _count_characters(character_class: str) -> Column:
    matches = F.regexp_extract_all("text", F.lit(f"{character_class}+"), 0)
    return F.length(F.array_join(matches, ""))


def _build_word_windows(words: Column) -> Column:
    """Build each sliding window as a string by concatenating two windows of half its width."""

    def double_width(half_windows: Column, width: int) -> Column:
        count = F.greatest(F.size(half_windows) - width, F.lit(0))
        left_halves = F.slice(half_windows, 1, count)
        right_halves = F.slice(half_windows, width + 1, count)
        return F.zip_with(
            left_halves, right_halves, lambda left, right: F.concat_ws(" ", left, right)
        )

    windows = words
    for power in range(WINDOW_WORDS.bit_length() - 1):
        windows = let(windows, partial(double_width, width=1 << power))
    return windows


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes duplicate windows adjacent, which keeps the cost near linear for any text.
    """

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_repeat(entry: Column, index: Column) -> Column:
            prev_window = F.get(sorted_windows, index - 1)["window"]
            next_window = F.get(sorted_windows, index + 1)["window"]
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return F.sort_array(F.filter(sorted_windows, is_repeat)["start"])

    def count_covered_words(starts: Column) -> Column:
        covered_lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(covered_lengths, F.lit(0), lambda acc, length: acc + length)

    indexed_windows = F.transform(
        windows,
        lambda window, index: F.struct(window.alias("window"), index.alias("start")),
    )
    repeated_word_count = let(
        let(F.sort_array(indexed_windows), find_repeat_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), repeated_word_count
    ).otherwise(0)

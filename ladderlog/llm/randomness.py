"""Distinguish generated keys from identifiers, paths and words using only Spark built-ins.

Each token is assigned the narrowest encoding that can represent it, then given three tests: a
chi-squared test of uniformity, a runs test on character classes, and a serial correlation test.

These tests have little power on short tokens, so the usual hypotheses are swapped. The null
hypothesis is that the token is structured, with an expected statistic that grows with its length.
A small p-value therefore requires a long token that still looks random, and a false discovery is
an ordinary token misclassified as a key.
"""

import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderlog.llm.columns import let

# Alphabets of common key encodings, narrowest first, each split into character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper-case hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper-case base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}

# Minimum contribution of each character of a structured token to the combined statistic.
_STRUCTURE_PER_CHARACTER = 0.5
# Approximate contribution of random variation to the combined statistic.
_CHANCE = 4.0
# A single word or number is never treated as a key, however uniform its character distribution.
_WORD_OR_NUMBER = r"^(?:[A-Z]?[a-z]*|[A-Z]*|[0-9]*)$"


def structure_p_value(token: Column) -> Column:
    """Return the p-value for the null hypothesis of a structured token; 1 if no encoding fits."""

    def compute_p_value(classes: Column) -> Column:
        expected = F.sqrt(_STRUCTURE_PER_CHARACTER * F.length(token) + _CHANCE)
        # The square root of a non-central chi-squared variable is roughly normal with variance 1.
        p_value = _normal_cdf(
            F.sqrt(_combined_test_statistic(token, classes)) - expected
        )
        return F.when(classes.isNull(), 1.0).otherwise(p_value)

    return let(_detect_encoding(token), compute_p_value)


def filter_benjamini_hochberg(candidates: Column, fdr: float) -> Column:
    """Keep array elements whose `p_value` is significant under the Benjamini-Hochberg procedure."""

    def filter_significant(family: Column) -> Column:
        sorted_p_values = F.sort_array(family["p_value"])
        within_threshold = F.filter(
            sorted_p_values, lambda p, i: p <= fdr * (i + 1) / F.size(family)
        )
        return let(
            F.array_max(within_threshold),
            lambda cutoff: F.filter(
                family, lambda element: element["p_value"] <= cutoff
            ),
        )

    return let(candidates, filter_significant)


def _detect_encoding(token: Column) -> Column:
    """Return the character classes of the narrowest encoding that fits the token, or null."""
    encoding = F.when(token.rlike(_WORD_OR_NUMBER) | (F.length(token) < 2), F.lit(None))
    for classes in ENCODINGS.values():
        matches_alphabet = token.rlike(f"^[{re.escape(''.join(classes))}]+$")
        encoding = encoding.when(matches_alphabet, F.lit(list(classes)))
    return encoding


def _combined_test_statistic(token: Column, classes: Column) -> Column:
    """Sum the tests' squared deviations. The result is roughly chi-squared for a random token."""
    alphabet = F.array_join(classes, "")

    def encode_character(character: Column) -> Column:
        in_class = F.transform(classes, lambda chars: F.contains(chars, character))
        return F.struct(
            F.position(character, alphabet).alias("value"),
            F.array_position(in_class, True).alias("kind"),
        )

    def compute_statistic(encoded: Column) -> Column:
        values = encoded["symbols"]["value"]
        class_ids = encoded["symbols"]["kind"]
        class_probs = encoded["shares"]
        return (
            _class_chi_squared(class_ids, class_probs)
            + F.greatest(_symbol_chi_squared(token, alphabet), F.lit(0.0)) ** 2
            + _runs_z_score(class_ids, class_probs) ** 2
            + _serial_correlation(values, F.length(alphabet)) ** 2
        )

    symbols = F.transform(F.split(token, ""), encode_character)
    class_probs = F.transform(
        classes, lambda chars: F.length(chars) / F.length(alphabet)
    )
    return let(
        F.struct(symbols.alias("symbols"), class_probs.alias("shares")),
        compute_statistic,
    )


def _class_chi_squared(class_ids: Column, class_probs: Column) -> Column:
    """Return Pearson's chi-squared statistic for a token's character class counts."""

    def compute_term(prob: Column, i: Column) -> Column:
        expected = prob * F.size(class_ids)
        return (
            F.size(F.filter(class_ids, lambda x: x == i + 1)) - expected
        ) ** 2 / expected

    return _array_sum(F.transform(class_probs, compute_term))


def _symbol_chi_squared(token: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared statistic for symbol counts as a z-score (Wilson-Hilferty)."""
    length = F.octet_length(token)
    dof = F.length(alphabet) - 1
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (length - F.octet_length(F.replace(token, symbol))) ** 2,
    )
    statistic = _array_sum(squared_counts) * F.length(alphabet) / length - length
    variance = 2 / (9 * dof)
    return (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)


def _runs_z_score(class_ids: Column, class_probs: Column) -> Column:
    """Return the z-score of the number of character class runs, relative to a random token."""
    n_pairs = F.size(class_ids) - 1
    p_two_same = _array_sum(F.transform(class_probs, lambda prob: prob**2))
    p_three_same = _array_sum(F.transform(class_probs, lambda prob: prob**3))
    n_transitions = _sum_adjacent_pairs(
        class_ids, lambda left, right: (left != right).cast("double")
    )
    variance = n_pairs * p_two_same * (1 - p_two_same) + 2 * (n_pairs - 1) * (
        p_three_same - p_two_same**2
    )
    return (n_transitions - n_pairs * (1 - p_two_same)) / F.sqrt(variance)


def _serial_correlation(values: Column, n_symbols: Column) -> Column:
    """Return the lag-1 autocorrelation as a z-score, for values from 1 to `n_symbols`."""
    centred = let(
        (n_symbols + 1) / 2,
        lambda mean: F.transform(values, lambda value: value - mean),
    )
    product_sum = _sum_adjacent_pairs(centred, lambda left, right: left * right)
    return product_sum / ((n_symbols**2 - 1) / 12) / F.sqrt(F.size(values) - 1)


def _sum_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    def sum_pairs(array: Column) -> Column:
        n_pairs = F.size(array) - 1
        return _array_sum(
            F.zip_with(F.slice(array, 1, n_pairs), F.slice(array, 2, n_pairs), func)
        )

    return let(values, sum_pairs)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normal_cdf(z_score: Column) -> Column:
    """Compute the standard normal CDF with Page's approximation, accurate to within 0.0002."""
    return let(z_score, lambda z: 1 / (1 + F.exp(-1.5976 * z - 0.070566 * z**3)))

"""Toxicity classification based on compression distance.

Each window of a text is compressed with two zstandard dictionaries, one trained on toxic text and
one on non-toxic text. Labelled documents calibrate two things: the log-likelihood ratio of each
difference in compressed size (the saving), and the mapping from a document's highest-scoring
segment, adjusted for document length, to a toxicity probability.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlog.functions import ColumnOrName
from ladderlog.llm.columns import map_texts
from ladderlog.llm.dictionaries import DictionaryPair, WindowCompressor
from ladderlog.workspace import materialize

# Documents scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.5

# Savings are clipped to plus or minus this many bytes before binning.
_MAX_SAVING = 8
_NUM_SAVING_BINS = 2 * _MAX_SAVING + 1
# Broadcasting this many ids takes about 50 MB per executor.
_MAX_BROADCAST_IDS = 2_000_000
# Raw scores are on a log scale, so a corpus of any size yields only a few thousand bins.
_RAW_SCORE_BIN_WIDTH = 0.01
# The prior assumes that a document is most likely non-toxic.
_PRIOR_COEFFICIENTS = (-3.0, 0.0)
_PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, log-likelihood ratios per saving bin, and logistic coefficients."""

    dictionaries: DictionaryPair
    evidence: tuple[float, ...]
    coefficients: tuple[float, float]

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is toxic. Null or empty text has a raw score of 0."""
        intercept, slope = self.coefficients
        raw_score = _compute_raw_score(
            _compute_compression_savings(text, self.dictionaries), self.evidence
        )
        return 1 / (1 + F.exp(-intercept - slope * raw_score))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows whose `text` scores below the threshold, unchanged and without a shuffle."""
    return docs.filter(model.score("text") < THRESHOLD)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 2_000,
    sample_characters: int = 4_000_000,
) -> ToxicityModel:
    """Fit a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic` as 0 or 1).

    Each dictionary is trained on at most `sample_documents` whole texts of its class, totalling at
    most `sample_characters`. Calibration uses all labelled documents after deduplication.

    Null ids, texts and labels are ignored, and an id with both labels is treated as toxic. A model
    trained without toxic examples rejects nothing.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1))
    labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = docs.select("doc_id", "text").filter(F.isnotnull("text"))

    sample = _sample_texts_by_label(texts, labels, sample_documents, sample_characters)
    dictionaries = DictionaryPair.train(toxic_texts=sample[1], ordinary_texts=sample[0])

    # Texts are never shuffled. If the labelled ids fit in a broadcast, skip compressing the rest.
    if labels.count() <= _MAX_BROADCAST_IDS:
        texts = texts.join(F.broadcast(labels.select("doc_id")), "doc_id", "left_semi")
    savings = _compute_compression_savings("text", dictionaries).alias("savings")
    features = texts.select("doc_id", F.xxhash64("text").alias("digest"), savings)
    examples = materialize(features.join(labels, "doc_id").drop("doc_id").distinct())
    log_ratios = _calibrate_windows(examples)
    return ToxicityModel(
        dictionaries, log_ratios, _calibrate_documents(examples, log_ratios)
    )


def _sample_texts_by_label(
    texts: DataFrame, labels: DataFrame, max_docs: int, max_chars: int
) -> dict[int, list[str]]:
    """Return a deterministic sample of texts for each label."""
    non_toxic, toxic = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_docs)
        for label in (0, 1)
    )
    sampled = texts.join(F.broadcast(non_toxic.union(toxic)), "doc_id")
    sort_keys = [F.xxhash64("doc_id"), F.xxhash64("text")]
    # Exclude texts longer than a tenth of the character budget.
    bounded = (
        sampled.filter(F.length("text") <= max_chars // 10)
        .orderBy(*sort_keys)
        .limit(2 * max_docs)
    )
    running_chars = F.sum(F.length("text")).over(
        Window.partitionBy("toxic").orderBy(*sort_keys)
    )
    rows = (
        bounded.withColumn("so_far", running_chars)
        .filter(F.col("so_far") <= max_chars)
        .collect()
    )
    rows.sort(key=lambda row: row.so_far)
    return {label: [row.text for row in rows if row.toxic == label] for label in (0, 1)}


def _compute_compression_savings(
    text: ColumnOrName, dictionaries: DictionaryPair
) -> Column:
    return map_texts(text, WindowCompressor(dictionaries).savings, "array<smallint>")


def _saving_to_bin(saving: Column) -> Column:
    """Map a saving to its index in the log-likelihood ratio table."""
    return F.least(
        F.greatest(saving + _MAX_SAVING, F.lit(0)), F.lit(_NUM_SAVING_BINS - 1)
    )


def _compute_raw_score(savings: Column, log_ratios: tuple[float, ...]) -> Column:
    """Score a text by the maximum subarray sum of its windows' log-likelihood ratios.

    Subtracts log(1 + n), roughly the maximum expected by chance in n windows, then applies asinh.
    """
    lookup = F.lit(list(log_ratios))

    def make_state(current_sum: Column, max_sum: Column) -> Column:
        return F.struct(current_sum.alias("current"), max_sum.alias("worst"))

    def update_state(acc: Column, saving: Column) -> Column:
        current_sum = F.greatest(
            acc["current"] + F.get(lookup, _saving_to_bin(saving)), F.lit(0.0)
        )
        return make_state(current_sum, F.greatest(acc["worst"], current_sum))

    max_sum = F.aggregate(savings, make_state(F.lit(0.0), F.lit(0.0)), update_state)[
        "worst"
    ]
    return F.asinh(max_sum - F.log1p(F.size(savings)))


def _calibrate_windows(examples: DataFrame) -> tuple[float, ...]:
    windows = examples.select("toxic", F.explode("savings").alias("saving"))
    counts = np.zeros((2, _NUM_SAVING_BINS))
    for toxic, bin_index, count in (
        windows.groupBy("toxic", _saving_to_bin(F.col("saving"))).count().collect()
    ):
        counts[toxic, bin_index] = count
    # Smooth with one pseudocount per bin, split by class frequency, so unseen bins score zero.
    totals = counts.sum(axis=1, keepdims=True) + 1
    non_toxic, toxic = (counts + totals / totals.sum()) / totals
    return tuple(np.log(toxic / non_toxic).tolist())


def _calibrate_documents(
    examples: DataFrame, log_ratios: tuple[float, ...]
) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method on document counts per raw score bin."""
    score_bin = F.round(
        _compute_raw_score(F.col("savings"), log_ratios) / _RAW_SCORE_BIN_WIDTH
    ).alias("step")
    histogram = (
        examples.select("toxic", score_bin).groupBy("toxic", "step").count().collect()
    )
    labels, bins, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    design = np.column_stack([np.ones_like(bins), bins * _RAW_SCORE_BIN_WIDTH])

    weights = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (counts * (labels - probs))
        hessian = (design.T * counts * probs * (1 - probs)) @ design
        l2_gradient = _PRIOR_STRENGTH * (weights - _PRIOR_COEFFICIENTS)
        weights += np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(2), gradient - l2_gradient
        )
    return tuple(weights.tolist())

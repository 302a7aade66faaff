"""Test the toxicity classifier's held-out accuracy. The insults are synthetic test data."""

import random
import zlib

import pytest

from ladderlog.llm import queries
from ladderlog.llm.dictionaries import DictionaryPair, WindowCompressor
from ladderlog.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    evaluate,
    get_executed_plan,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

INSULTS = ["grumblewort", "snarkface", "dolthead"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def insulting(seed: int, words: int) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split(" ")
    for _ in range(2 + words // 50):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    texts = [(prose if seed % 5 else insulting)(seed, 20 + seed) for seed in range(300)]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(300)]
    edge_case_labels = [
        (0, 1),
        (0, 0),
        (1, None),
        (None, 1),
        (300, 1),
        (301, 0),
        (9_999, 1),
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    return fit_toxicity(
        docs.union(docs.limit(3)),
        make_df(spark, LABEL_SCHEMA, labels + edge_case_labels),
    )


def test_only_windows_with_discriminative_words_compress_differently():
    pair = DictionaryPair.train(
        [insulting(seed, 100) for seed in range(40)],
        [prose(seed, 100) for seed in range(40, 200)],
    )
    savings = WindowCompressor(pair).savings
    assert set(savings(prose(999, 500))) == {0}
    assert all(
        max(savings(text)) > 3 for text in ["SNARKFACE!", f"{prose(5, 19)} dolthead"]
    )


def test_near_duplicates_do_not_bias_toxic_dictionary():
    near_duplicates = [f"{prose(1, 200)} innocuous {seed}" for seed in range(50)]
    pair = DictionaryPair.train(
        near_duplicates, [prose(seed, 200) for seed in range(2, 100)]
    )
    assert b"innoc" not in pair.toxic


def test_classifies_unseen_texts(spark, model):
    seeds = range(1_000, 1_050)
    assert (
        min(evaluate(spark, model.score, [insulting(seed, 80) for seed in seeds])) > 0.5
    )
    assert max(evaluate(spark, model.score, [prose(seed, 80) for seed in seeds])) < 0.5


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = prose(7, 200_000)
    clean_score, toxic_score = evaluate(
        spark, model.score, [long_text, f"{long_text} {insulting(8, 200)}"]
    )
    assert clean_score < 0.5 < toxic_score


def test_drop_toxic_preserves_edge_case_rows_without_shuffle(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [insulting(1, 50), *EDGE_CASE_TEXTS])
    )
    filtered_df = drop_toxic(docs, model)
    assert_same_rows(filtered_df, docs.filter("doc_id > 0"))
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert drop_toxic(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_model_without_toxic_examples_predicts_non_toxic(spark, labels):
    texts = [prose(1, 50), prose(2, 50)]
    model = fit_toxicity(
        documents(spark, texts if labels else []), make_df(spark, LABEL_SCHEMA, labels)
    )
    assert all(
        0 < score < 0.5
        for score in evaluate(spark, model.score, [*texts, *EDGE_CASE_TEXTS])
    )


def test_held_out_accuracy(spark, season_dir):
    result = collect_by_id(queries.toxicity_scores(spark, season_dir))
    assert len(result) == len(stored(season_dir, "documents"))
    for doc_id, row in result.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.5)

    predictions = {0: [], 1: []}
    for label in stored(season_dir, "labels"):
        if (row := result[label["doc_id"]])["held_out"]:
            predictions[label["toxic"]].append(row["predicted"])
    assert sum(predictions[1]) >= 0.8 * len(predictions[1])
    assert sum(predictions[0]) <= 0.02 * len(predictions[0])

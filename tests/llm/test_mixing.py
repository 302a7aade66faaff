"""Tests for source mixing: target allocation, hierarchical quota splitting and the mixed output."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.llm import corpus, mixing, queries
from ladderlog.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    mix_sources,
    plan_mix,
    split_quotas,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    get_executed_plan,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixConfig(
    {"hot": 1, "rare": 5, None: 2, "blank": 1}, block_words=60, shard_words=1_500
)


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 14 + [None] * 4 + ["rare", "unlisted"]
    rows = [(n, "word " * (1 + n % 23), sources[n % 20]) for n in range(1_000)]
    rows += [(None, text, "hot") for text in EDGE_CASE_TEXTS] + [
        (2_000, None, "blank"),
        rows[0],
    ]
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_capped_shares(80, [5, 2, 1], [100, 100, 100]) == [50, 20, 10]
    assert allocate_capped_shares(80, [5, 2, 1], [20, 30, 100]) == [20, 30, 30]
    assert allocate_capped_shares(80, [5, 2, 1], [0, 3, 6]) == [0, 3, 6]


def test_split_quotas_partitions_every_quota_exactly():
    quotas = np.array([5_000, 0, 3, 1_234])
    leaves = list(split_quotas(quotas, 13, range(13), seed=1))
    ends = np.zeros(4)
    for _, starts, counts in leaves:
        assert (starts == ends).all() and counts.sum() in (479, 480)
        assert abs(counts[0] / counts.sum() - 0.8) < 0.08
        ends = starts + counts
    assert (ends == quotas).all()
    np.testing.assert_equal(
        list(split_quotas(quotas, 13, range(4, 9), seed=1)), leaves[4:9]
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_sources_meet_target_word_counts(docs):
    rows_by_source = defaultdict(list)
    for row in plan_mix(docs, RECIPE).collect():
        rows_by_source[row.document.source].append(row)
    assert {source: len(rows) for source, rows in rows_by_source.items()} == {
        "hot": 709,
        None: 200,
        "rare": 50,
        "blank": 1,
    }

    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    remaining = sum(sizes.values()) - 3 * sizes["rare"]
    targets = {
        "rare": 3 * sizes["rare"],
        "blank": 0,
        "hot": remaining / 3,
        None: 2 * remaining / 3,
    }
    for source, rows in rows_by_source.items():
        assert {(row.source_size, row.target) for row in rows} == {
            (sizes[source], targets[source])
        }
        assert (
            abs(sum(row.size * len(row.draws) for row in rows) - targets[source]) <= 12
        )
        draw_counts = {len(row.draws) for row in rows}
        assert max(draw_counts) <= 3 and max(draw_counts) - min(draw_counts) <= 1


def test_shards_interleave_sources_and_match_plan(docs):
    mixed_df = mix_sources(docs, RECIPE)
    shards = defaultdict(list)
    for shard, document in mixed_df.collect():
        shards[shard].append(document)
    assert sorted(shards) == list(range(8))
    for rows in shards.values():
        assert {row.source for row in rows} == {"hot", "rare", None}
        assert (
            sum(prev.source != curr.source for prev, curr in zip(rows, rows[1:]))
            > len(rows) / 3
        )

    plan_rows = plan_mix(docs.repartition(5), RECIPE).collect()
    expected_counts = Counter(
        (draw.shard, row.document) for row in plan_rows for draw in row.draws
    )
    assert expected_counts == Counter(
        (shard, row) for shard, rows in shards.items() for row in rows
    )
    assert mixed_df.select("document.*").columns == docs.columns


@pytest.mark.usefixtures("tiny_tasks")
def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    rows = [(n, "word " * 10, "ab"[n % 2]) for n in range(600)] + [
        (None, "same " * 10, "b")
    ] * 300
    docs_df = make_df(spark, DOCUMENT_SCHEMA, rows).selectExpr(
        "*", "map('of', source) AS crowded"
    )
    config = MixConfig({"a": 2, "b": 1}, block_words=40, shard_words=1_500)

    def count_mixed_rows(df: DataFrame) -> Counter:
        mixed_rows = mix_sources(df, config).collect()
        return Counter((shard, row.source, row.doc_id) for shard, row in mixed_rows)

    mix_counts = count_mixed_rows(docs_df)
    assert Counter(source for _, source, _ in mix_counts.elements()) == {
        "a": 600,
        "b": 300,
    }
    duplicates = Counter(
        shard for shard, _, doc_id in mix_counts.elements() if doc_id is None
    )
    assert (
        len(duplicates) == 6
        and max(duplicates.values()) < 50
        and 120 < duplicates.total() < 180
    )
    assert count_mixed_rows(docs_df.repartition(3)) == mix_counts


@pytest.mark.usefixtures("tiny_tasks")
def test_sort_merge_join_fallback_matches_broadcast_join(docs, monkeypatch):
    broadcast_df = mix_sources(docs, RECIPE)
    monkeypatch.setattr(mixing, "_MAX_BROADCAST_ROWS", 0)
    shuffled_df = mix_sources(docs, RECIPE)
    assert "SortMergeJoin" in get_executed_plan(
        shuffled_df
    ) and "SortMergeJoin" not in get_executed_plan(broadcast_df)
    assert Counter(broadcast_df.collect()) == Counter(shuffled_df.collect())


def test_many_small_sources_meet_targets_without_collecting_documents(
    spark, monkeypatch
):
    num_sources = 3_000
    docs_df = spark.range(20 * num_sources).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + id % 7) AS text",
        f"string(id % {num_sources}) AS source",
    )
    original_collect = type(docs_df).collect
    collected = []

    def spy_collect(df: DataFrame) -> list:
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(type(docs_df), "collect", spy_collect)
    plan_df = plan_mix(docs_df, corpus.build_training_mix_config(docs_df))
    assert max(map(len, collected)) == num_sources

    totals_df = plan_df.groupBy("document.source", "target").agg(
        F.sum(F.col("size") * F.size("draws"))
    )
    deviations = [
        abs(word_count - target) for _, target, word_count in totals_df.collect()
    ]
    assert len(deviations) == num_sources and max(deviations) <= 1


def test_handles_empty_input_and_rejects_zero_weight(docs):
    assert mix_sources(
        docs.limit(0), corpus.build_training_mix_config(docs.limit(0))
    ).isEmpty()
    assert mix_sources(docs, MixConfig({"blank": 1})).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        MixConfig({"hot": 0})


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources_df = make_df(
        spark, "source string", [(name,) for name in [None, "é", "a", "Z", "a", ""]]
    )
    weights = corpus.build_training_mix_config(sources_df).weights
    assert list(weights.items()) == [("", 5), ("Z", 2), ("a", 1), ("é", 5), (None, 2)]


def test_source_mix_query_preserves_total_word_count(spark, season_dir):
    mix_df = queries.source_mix(spark, season_dir)
    result = collect_by_id(mix_df)
    sampled_words = Counter()
    targets = {}
    for document in stored(season_dir, "documents"):
        row = result[document["doc_id"]]
        assert row["size"] == len(document["text"].encode().split())
        sampled_words[document["source"]] += row["taken"]
        targets[document["source"]] = row["target"]
    assert sum(targets.values()) == pytest.approx(
        sum(row["size"] for row in result.values())
    )
    assert dict(sampled_words) == pytest.approx(targets, rel=0.02)
    assert_same_rows(queries.source_mix(spark, season_dir), mix_df)

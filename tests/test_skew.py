"""Skew-aware operators must match a plain window or join and distribute hot keys across partitions."""

from datetime import timedelta
from functools import partial
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlog.analytics.history import team_name_history
from ladderlog.audits.log import score_corrections
from ladderlog.operators import ordering, skew
from ladderlog.operators.components import connected_components
from ladderlog.operators.log import compact
from ladderlog.operators.ordering import (
    with_row_numbers,
    with_preceding_aggregates,
    with_rank_counts,
)
from ladderlog.operators.skew import (
    max_aggregate,
    lowest,
    salted_join,
    sum_aggregate,
    with_group_aggregates,
)
from ladderlog.schemas import LEAGUE_KEY, LOG_SCHEMA
from ladderlog.workspace import materialize
from tests.support import (
    CALENDAR,
    assert_same_rows,
    at,
    make_df,
    poll,
    collect_sorted_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("tiny_tasks", "cluster_like")

HOT_LEAGUE = 5


@pytest.fixture
def rows(spark) -> DataFrame:
    rng = Random(1)
    league_sizes = {HOT_LEAGUE: 900, 6: 40, 7: 1} | {
        league: 7 for league in range(10, 30)
    }
    teams = [
        (league, 300 * team, rng.choice([None, 0, 0, 0, 1, 2, 9]))
        for league, size in league_sizes.items()
        for team in range(size)
    ]
    rng.shuffle(teams)
    return make_df(spark, "league_id bigint, league_entry bigint, score bigint", teams)


def assert_hot_league_is_distributed(df: DataFrame) -> None:
    rows_with_partition_id = df.withColumn("task", F.spark_partition_id()).toPandas()
    partition_shares = rows_with_partition_id[
        rows_with_partition_id.league_id == HOT_LEAGUE
    ].task.value_counts(normalize=True)
    assert partition_shares.max() < 0.5


def test_row_numbers_match_plain_window(rows):
    sort_orders = {
        "up": [F.asc_nulls_last("score"), "league_entry"],
        "down": [F.desc("score"), F.desc("league_entry")],
    }
    expected_columns = {
        name: F.row_number()
        .over(Window.partitionBy(*LEAGUE_KEY).orderBy(*order))
        .cast("long")
        for name, order in sort_orders.items()
    }
    result = with_row_numbers(rows, LEAGUE_KEY, **sort_orders)
    assert_same_rows(result, rows.withColumns(expected_columns))
    assert_hot_league_is_distributed(result)


def test_preceding_aggregates_match_plain_window(rows):
    aggregates = {
        "most": max_aggregate("score"),
        "least": lowest("score"),
        "sum": sum_aggregate("score"),
    }
    league_window = Window.partitionBy(*LEAGUE_KEY).orderBy("league_entry")
    preceding_window = league_window.rowsBetween(Window.unboundedPreceding, -1)
    builtin_aggregates = {
        "most": F.max("score"),
        "least": F.min("score"),
        "sum": F.sum("score"),
    }
    result = with_preceding_aggregates(rows, LEAGUE_KEY, ["league_entry"], **aggregates)
    expected = rows.withColumns(
        {name: agg.over(preceding_window) for name, agg in builtin_aggregates.items()}
    )
    assert_same_rows(result, expected)
    assert_hot_league_is_distributed(result)


def test_rank_counts_match_brute_force(rows):
    teams = collect_sorted_rows(rows.dropna())

    def compute_rank_counts(league: int, team_score: int) -> tuple[int, int, int]:
        signs = [
            (score > team_score) - (score < team_score)
            for other_league, _, score in teams
            if other_league == league
        ]
        return signs.count(-1), signs.count(0), signs.count(1)

    expected = [
        (league, team, score, *compute_rank_counts(league, score))
        for league, team, score in teams
    ]
    assert (
        collect_sorted_rows(with_rank_counts(rows.dropna(), LEAGUE_KEY, "score"))
        == expected
    )


def test_group_aggregates_match_plain_window(rows):
    result = with_group_aggregates(rows, LEAGUE_KEY, points=sum_aggregate("score"))
    expected = rows.withColumn(
        "points", F.sum("score").over(Window.partitionBy(*LEAGUE_KEY))
    )
    assert_same_rows(result, expected)
    assert_hot_league_is_distributed(result)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_with_null_and_duplicate_keys(spark, rows, how):
    lookup_rows = [
        (HOT_LEAGUE, 0, "a"),
        (HOT_LEAGUE, 0, "b"),
        (HOT_LEAGUE, None, "c"),
        (10, 0, "d"),
    ]
    lookup_df = make_df(
        spark, "league_id bigint, score bigint, note string", lookup_rows
    )
    result = salted_join(rows, lookup_df, ["league_id", "score"], how)
    assert_same_rows(
        result,
        rows.join(lookup_df, ["league_id", "score"], how).select(*result.columns),
    )


def test_salted_join_distributes_identical_rows(spark):
    duplicates_df = spark.range(2_000, numPartitions=40).select(
        F.lit(HOT_LEAGUE).alias("league_id"), F.lit(1).alias("league_entry")
    )
    lookup_df = make_df(spark, "league_id int, note string", [(HOT_LEAGUE, "a")])
    result = salted_join(duplicates_df.checkpoint(), lookup_df, LEAGUE_KEY)
    assert result.count() == 2_000
    assert_hot_league_is_distributed(result)


def test_salted_join_distributes_hot_keys_beyond_max_listed_groups(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", 1)
    rows = rows.union(spark.range(1_000).select(F.lit(-1), "id", F.lit(0)))
    lookup_df = make_df(
        spark, "league_id bigint, note string", [(HOT_LEAGUE, "a"), (7, "b")]
    )
    result = salted_join(rows, lookup_df, LEAGUE_KEY, "left")
    assert_same_rows(result, rows.join(lookup_df, LEAGUE_KEY, "left"))
    assert_hot_league_is_distributed(result)


@pytest.mark.parametrize(
    "job",
    [compact, team_name_history, partial(score_corrections, calendar=CALENDAR)],
    ids=["compact", "names", "corrections"],
)
def test_skewed_team_is_sorted_across_multiple_partitions(spark, monkeypatch, job):
    rng = Random(3)
    times = [str(at("2025-08-16") + timedelta(hours=hour)) for hour in range(600)]
    log_rows = [
        poll(1, time, league_id=league, event_total=points, entry_name=f"Team {points}")
        for league, count in [(HOT_LEAGUE, 600), (6, 8)]
        for time, points in zip(times, rng.choices([1, 2], k=count))
    ]
    log_df = make_df(spark, LOG_SCHEMA, log_rows)
    with settings(spark, {skew.LARGE_GROUP_SETTING: "100000"}):
        unsplit_result = job(log_df).toArrow()

    materialized_dfs = []

    def materialize_and_capture(df: DataFrame) -> DataFrame:
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(ordering, "materialize", materialize_and_capture)
    assert_same_rows(job(log_df), unsplit_result)
    assert materialized_dfs
    for materialized_df in materialized_dfs:
        assert_hot_league_is_distributed(materialized_df)


def with_size_route(df: DataFrame, group_keys: list[str]) -> DataFrame:
    return skew.apply_by_group_size(
        df,
        group_keys,
        small=lambda small_df: small_df.withColumn("route", F.lit("small")),
        large=lambda large_df: large_df.withColumn("route", F.lit("large")),
    )


def test_large_groups_are_detected_with_timestamp_and_null_keys(spark):
    hot_key = at("2025-11-02 04:45")
    cold_key = at("2025-11-02 03:45")
    polls_df = make_df(
        spark, "at timestamp", [(hot_key,), (None,)] * 11 + [(cold_key,)] * 10
    )
    expected = {(hot_key, "large"), (None, "large"), (cold_key, "small")}
    assert set(collect_sorted_rows(with_size_route(polls_df, ["at"]))) == expected


def test_large_groups_are_detected_from_size_estimate(spark):
    polls_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 10) AS league_id"
    )
    with settings(
        spark, {skew.LARGE_GROUP_SETTING: str(skew.DEFAULT_LARGE_GROUP_ROWS)}
    ):
        counts_df = with_size_route(polls_df, LEAGUE_KEY).groupBy("route").count()
    assert collect_sorted_rows(counts_df) == [("large", 100_000), ("small", 200_000)]


def test_all_groups_are_split_when_max_listed_groups_is_exceeded(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", 1)
    assert collect_sorted_rows(
        with_size_route(rows, LEAGUE_KEY).groupBy("route").count()
    ) == [("large", rows.count())]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(2).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((50, n) for n in range(20, 80)),
        (7, 7),
        (2, 1),
        (1, 2),
    ]
    expected = [
        (2, 1),
        *((n, 20) for n in range(21, 80)),
        *((n, 100) for n in range(101, 400)),
    ]
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )

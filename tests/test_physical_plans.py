"""Check physical plans for performance problems that small test datasets would not reveal."""

import re

import pytest
from pyspark.sql import DataFrame

from ladderlog.analytics import queries as analytics
from ladderlog.operators.gameweeks import filter_gameweek
from ladderlog.operators.log import (
    filter_by_time_ranges,
    find_leagues_with_history,
    filter_by_days,
)
from ladderlog.plans.rebuild import rebuild_gameweeks
from ladderlog.reports import queries as reports
from ladderlog.schemas import LOG_SCHEMA, TEAM_KEY
from ladderlog.sources.dataset import Dataset
from tests.support import CALENDAR, at, make_df, poll, settings

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_gameweek_table_prunes_rows_and_columns_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(Dataset(spark, small_dir).gameweeks)
    assert "row_number(), 1, Partial" in plan
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(updated_at", plan)
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan)
    assert {
        "league_id",
        "league_entry",
        "event_total",
        "updated_at",
    } in get_scanned_columns(plan)


def test_unused_name_and_flag_columns_are_pruned(spark, small_dir, plan_of):
    plan = plan_of(analytics.gameweek_movers(spark, small_dir))
    (columns,) = get_scanned_columns(plan)
    assert "entry_name" not in columns and "Join" not in plan


def test_last_update_scans_only_two_columns(spark, small_dir, plan_of):
    plan = plan_of(reports.last_update(spark, small_dir))
    assert get_scanned_columns(plan) == [{"league_id", "updated_at"}]


def test_single_gameweek_read_pushes_down_time_bounds(spark, small_dir, plan_of):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(Dataset(spark, small_dir).gameweek("GW7"))
    scans = re.findall(r"PushedFilters: .*", plan)
    assert len(scans) == 2
    for scan in scans:
        assert "GreaterThanOrEqual(updated_at" in scan and "LessThan(updated_at" in scan


def test_join_with_missing_table_is_eliminated(spark, small_dir, store, plan_of):
    joined_df = Dataset(spark, small_dir).log.join(
        store.gameweeks.read(), TEAM_KEY, "full"
    )
    assert "Join" not in plan_of(joined_df)


def test_filtered_store_reads_prune_partitions(spark, store, plan_of):
    store.append_to_log(make_df(spark, LOG_SCHEMA, [poll(1, "2025-08-20")]))
    log_df = store.log.read()
    rebuild_gameweeks(store, log_df, CALENDAR)
    filtered_dfs = [
        filter_by_days(log_df, [at("2025-08-20").date()]),
        filter_by_time_ranges(log_df, [CALENDAR.spans[1], CALENDAR.spans[3]]),
        find_leagues_with_history(log_df),
        filter_gameweek(store.gameweeks.read(), "GW1"),
    ]
    for df in filtered_dfs:
        assert re.search(
            r"PartitionFilters: \[.*(snapshot_date|gameweek_no)", plan_of(df)
        )

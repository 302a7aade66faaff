"""Check that larger inputs increase task count, not task size, and add no unnecessary shuffles."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.analytics.managers import similar_manager_names
from ladderlog.audits.log import rank_audit, score_corrections
from ladderlog.operators.changes import with_change_type
from ladderlog.operators.gameweeks import build_gameweek_table
from ladderlog.operators.log import top_scorers
from ladderlog.operators.skew import LARGE_GROUP_SETTING, TASK_ROWS_SETTING
from ladderlog.plans.consolidate import consolidate_files
from ladderlog.plans.merge import merge_batch
from ladderlog.plans.rebuild import rebuild_gameweeks
from ladderlog.reports import queries as reports
from ladderlog.schemas import LOG_SCHEMA, ROSTER_SCHEMA, STANDING_COLUMNS, TEAM_POLL_KEY
from ladderlog.streaming.dedupe import DISTINCT_LOG
from tests.support import (
    CALENDAR,
    assert_same_rows,
    make_daily_polls,
    make_df,
    max_rows_written_per_task,
    poll,
    collect_sorted_rows,
    settings,
    count_shuffles_with_column,
    written_plans,
)

TASK_ROWS = 100


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Configure far fewer shuffle partitions than the test data requires."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "2",
        TASK_ROWS_SETTING: str(TASK_ROWS),
        LARGE_GROUP_SETTING: str(TASK_ROWS),
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def log(spark) -> DataFrame:
    return make_daily_polls(spark)


def assert_small_partitions(df: DataFrame, row_count: int) -> None:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    assert len(partition_ids) == row_count
    assert partition_ids.value_counts(normalize=True).max() < 0.25


def test_name_variants_are_never_broadcast(spark, capsys):
    # These names are synthetic test data.
    managers = [
        {
            "league_id": league,
            "player_first_name": first_name,
            "player_last_name": "Lee",
        }
        for league, first_name in enumerate(["Ann", "Anna", "Ann", "Inn", "Nan"])
    ]
    pairs_df = similar_manager_names(make_df(spark, ROSTER_SCHEMA, managers))
    assert collect_sorted_rows(pairs_df) == [
        ("ann lee", "anna lee", 2, 1),
        ("ann lee", "inn lee", 2, 1),
    ]
    pairs_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_file_compaction_scales_task_count_with_row_count(store, log):
    store.append_to_log(log.where("league_entry = 1"))
    store.append_to_log(log.where("league_entry = 2"))
    consolidate_files(store)
    assert_same_rows(store.log.read().select(*log.columns), log)
    assert max_rows_written_per_task(store.log) <= 5 * TASK_ROWS


def test_top_scorers_uses_small_partitions(log):
    assert_small_partitions(top_scorers(log), 1_000)


def test_score_corrections_uses_small_partitions(log):
    assert_small_partitions(score_corrections(log, CALENDAR), 1_300)


def test_rank_audit_uses_small_partitions(log):
    assert_small_partitions(rank_audit(log), 1_000)


def test_rebuild_and_merge_each_shuffle_once(store, log, monkeypatch):
    with written_plans(monkeypatch) as rebuild_plans:
        rebuild_gameweeks(store, log.where("league_entry = 1"), CALENDAR)
    with written_plans(monkeypatch) as merge_plans:
        merge_batch(store, log, log.where("league_entry = 2"))
    assert (
        count_shuffles_with_column("entry_name", rebuild_plans)
        == count_shuffles_with_column("entry_name", merge_plans)
        == 1
    )
    assert_same_rows(store.gameweeks.read(), build_gameweek_table(log, CALENDAR))


@pytest.mark.usefixtures("cluster_like")
def test_change_detection_uses_small_partitions(log):
    changes_df = with_change_type(log.where("league_entry = 1"), log, TEAM_POLL_KEY)
    assert_small_partitions(changes_df, 2_000)
    assert collect_sorted_rows(changes_df.groupBy("change").count()) == [
        ("inserted", 1_000),
        ("kept", 1_000),
    ]


@pytest.mark.parametrize(
    ("order", "only_late"), [("loaded_at", True), ("league_id", False)]
)
def test_append_shuffles_only_rows_that_would_create_small_files(
    spark, store, log, tmp_path, monkeypatch, order, only_late
):
    source_dir = str(tmp_path / "polls")
    split_size_key = "spark.sql.files.maxPartitionBytes"
    late_poll = poll(3, "2025-08-12", "2025-08-30")
    log = log.union(
        make_df(
            spark, LOG_SCHEMA, [late_poll, late_poll, late_poll | {"loaded_at": None}]
        )
    )
    log.repartitionByRange(10, order).write.parquet(source_dir)
    with settings(spark, {TASK_ROWS_SETTING: "2000", split_size_key: "77m"}):
        with written_plans(monkeypatch) as plans:
            store.append_to_log(spark.read.parquet(source_dir))
        assert spark.conf.get(split_size_key) == "77m"
    assert count_shuffles_with_column("entry_name", plans) == 1
    assert ("Union" in plans[-1]) == only_late
    assert_same_rows(store.log.read().select(*log.columns), log)


def test_append_unseen_shuffles_once(store, log, monkeypatch):
    table = store.table(DISTINCT_LOG)
    table.append_unseen(log.where("league_entry = 1"))
    with written_plans(monkeypatch) as plans:
        table.append_unseen(log.union(log))
    assert count_shuffles_with_column("entry_name", plans) == 1
    assert_same_rows(
        table.read().select(*STANDING_COLUMNS), log.select(*STANDING_COLUMNS)
    )


def test_dashboard_base_table_is_built_with_one_shuffle(
    spark, log, tmp_path, monkeypatch
):
    log.write.parquet(str(tmp_path / "standings_log.parquet"))
    CALENDAR.to_frame(spark).write.parquet(str(tmp_path / "gameweek_deadlines.parquet"))
    with written_plans(monkeypatch) as plans:
        manifest_df = reports.publish_dashboard(spark, str(tmp_path))
    assert count_shuffles_with_column("entry_name", plans[:1]) == 1
    assert dict(collect_sorted_rows(manifest_df, "report", "report_rows")) == {
        "last_update": 50,
        "team_summary": 100,
        "latest_standings": 100,
        "standings_history": 300,
    }

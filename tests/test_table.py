from dataclasses import replace

import pytest

from ladderlog.sources.table import BUCKET_SETTING, LEAGUE_BUCKET, TableLayout, Table
from tests.support import (
    Stopped,
    list_data_files,
    make_df,
    find_rewritten_partitions,
    collect_sorted_rows,
    settings,
)

SCHEMA = "week bigint, team bigint, note string"
BY_WEEK = TableLayout("notes", SCHEMA, partition="week", optional=("note",))


@pytest.fixture
def table(spark, store) -> Table:
    notes_table = store.table(BY_WEEK)
    notes_table.append(
        make_df(spark, SCHEMA, [(1, 10, "a"), (2, 20, "b"), (3, 30, "c")])
    )
    return notes_table


def test_missing_and_empty_tables_read_with_same_schema(store):
    notes_table = store.table(BY_WEEK)
    before_create_df = notes_table.read()
    notes_table.create()
    assert notes_table.path.exists()
    assert before_create_df.dtypes == notes_table.read().dtypes
    assert before_create_df.isEmpty() and notes_table.read().isEmpty()


def test_create_is_noop_for_existing_table(table):
    table.create()
    assert table.read().count() == 3


def test_append_resolves_columns_by_name(spark, table):
    table.append(make_df(spark, "extra int, team int, week int", [(0, 11, 1)]))
    assert collect_sorted_rows(table.read([1, 9])) == [(1, 10, "a"), (1, 11, None)]


def test_append_does_not_commit_orphan_files_from_killed_write(spark, table):
    orphan_task_dir = table.path / "_temporary/0/task_202601010000000000_0001_m_000000"
    make_df(spark, SCHEMA, [(1, 99, "orphan")]).write.partitionBy("week").parquet(
        orphan_task_dir.uri
    )
    table.append(make_df(spark, SCHEMA, [(1, 11, "new")]))
    assert collect_sorted_rows(table.read([1])) == [(1, 10, "a"), (1, 11, "new")]


def test_append_raises_on_missing_required_column(spark, table):
    with pytest.raises(ValueError, match="team"):
        table.append(make_df(spark, "week bigint, teem bigint", [(1, 1)]))


def test_append_unseen_deduplicates_and_is_idempotent(spark, table):
    incoming_df = make_df(
        spark, SCHEMA, [(1, 10, "a"), (1, None, None), (1, None, None)]
    )
    assert table.append_unseen(incoming_df) == [1]
    table.append_unseen(incoming_df)
    assert collect_sorted_rows(table.read([1])) == [(1, 10, "a"), (1, None, None)]


def test_replace_with_empty_dataframe_truncates_table(spark, table):
    table.replace(make_df(spark, SCHEMA, []))
    assert table.read().isEmpty()
    assert table.read().columns == ["week", "team", "note"]


@pytest.mark.parametrize("partition", ["week", None])
def test_failed_replace_preserves_existing_rows(spark, store, partition):
    table = store.table(replace(BY_WEEK, partition=partition))
    table.append(make_df(spark, SCHEMA, [(1, 10, "a"), (2, 20, "b"), (3, 30, "c")]))
    failing_df = spark.range(3).selectExpr("id AS week", "1 DIV (id - 2) AS team")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert table.read().count() == 3


def test_rewrite_clears_or_replaces_only_specified_partitions(table):
    files_before = list_data_files(table)
    table.rewrite(table.read([1]).replace("a", "z"), [1, 2])
    assert collect_sorted_rows(table.read()) == [(1, 10, "z"), (3, 30, "c")]
    assert find_rewritten_partitions(table, files_before) == {"week=1", "week=2"}


@pytest.mark.parametrize("partition", ["week", None])
def test_rewrite_interrupted_after_deleting_old_rows_is_recovered(
    spark, store, monkeypatch, partition
):
    layout = TableLayout("notes", SCHEMA, partition=partition)
    notes_table = store.table(layout)
    notes_table.append(make_df(spark, SCHEMA, [(1, 10, "keep"), (1, 11, "drop")]))
    original_overwrite = notes_table._overwrite

    def truncate_and_fail(df, *args):
        original_overwrite(df.limit(0), *args)
        raise Stopped

    monkeypatch.setattr(notes_table, "_overwrite", truncate_and_fail)
    with pytest.raises(Stopped):
        notes_table.rewrite(
            notes_table.read().filter("note = 'keep'"), [1] if partition else None
        )

    reopened_table = store.table(layout)
    reopened_table.append(make_df(spark, SCHEMA, [(1, 12, "later")]))
    reopened_table.recover()
    assert collect_sorted_rows(reopened_table.read()) == [
        (1, 10, "keep"),
        (1, 12, "later"),
    ]


def test_table_retains_initial_bucket_count(spark, store):
    layout = TableLayout("leagues", "league_id bigint", partition=LEAGUE_BUCKET)
    leagues_df = spark.range(100).toDF("league_id")
    with settings(spark, {BUCKET_SETTING: "3"}):
        store.table(layout).append(leagues_df)
    assert store.table(layout).partitions_of(leagues_df) == [0, 1, 2]

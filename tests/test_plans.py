"""Tests for the batch jobs: their output, the partitions they rewrite, and reruns."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from ladderlog.audits.store import daily_files, load_status
from ladderlog.catalog import get_all_queries
from ladderlog.functions.times import EPOCH
from ladderlog.operators.calendar import Calendar, CalendarError
from ladderlog.operators.gameweeks import build_gameweek_table
from ladderlog.operators.log import filter_by_days
from ladderlog.plans import merge
from ladderlog.plans.calendar_change import change_calendar
from ladderlog.plans.consolidate import consolidate_files
from ladderlog.plans.daily_load import LoadInputs, append_new_rows, run_daily_load
from ladderlog.plans.rebuild import rebuild_gameweeks
from ladderlog.plans.refresh import refresh_from_high_water_marks, with_refreshed_flag
from ladderlog.plans.retention import expire_snapshots
from ladderlog.plans.roster import read_roster, upsert_roster
from ladderlog.plans.seasons import SeasonStores
from ladderlog.schemas import (
    CALENDAR_DOCUMENT_SCHEMA,
    LOG_SCHEMA,
    ROSTER_SCHEMA,
    STANDING_COLUMNS,
)
from ladderlog.sources.dataset import Dataset
from ladderlog.sources.landing import write_to_landing
from ladderlog.sources.store import Store
from tests.support import (
    CALENDAR,
    Stopped,
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    poll,
    find_rewritten_partitions,
    collect_sorted_rows,
)


def load(store: Store, rows: list[dict]) -> None:
    store.append_to_log(make_df(store.spark, LOG_SCHEMA, rows))


def assert_equals_rebuild(store: Store) -> None:
    assert_same_rows(
        store.gameweeks.read(), build_gameweek_table(store.log.read(), store.calendar())
    )


@pytest.fixture
def built(store) -> Store:
    """Return a store with two leagues, each polled in the first two gameweeks."""
    rows = [
        poll(team, day, league_id=league, event_total=team)
        for league, team in [(1, 1), (1, 2), (2, 3)]
        for day in ["2025-08-20", "2025-08-25"]
    ]
    load(store, rows)
    rebuild_gameweeks(store, store.log.read(), CALENDAR)
    return store


@pytest.fixture
def inputs(spark, awkward_dir) -> LoadInputs:
    return LoadInputs.landed_from(Dataset(spark, awkward_dir))


def test_second_load_skips_early_backfill_and_preserves_gameweek_table(store, inputs):
    run_daily_load(inputs, store)
    table = store.gameweeks.read().toArrow()
    status = load_status(store).toArrow()
    run_daily_load(inputs, store)
    assert_same_rows(store.gameweeks.read(), table)
    columns = ["league_id", "early_rows"]
    assert collect_sorted_rows(load_status(store), *columns) == collect_sorted_rows(
        status, *columns
    )
    assert store.log.read().count() > sum(status["log_rows"].to_pylist())


def test_partial_backfill_is_completed_on_retry(spark, store, inputs, monkeypatch):
    original_append = store.append_to_log

    def append_one_day_then_fail(df):
        original_append(filter_by_days(df, [date(2025, 8, 1)]))
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store, "append_to_log", append_one_day_then_fail)
        append_new_rows(inputs, store)
    append_new_rows(inputs, store)

    reference_store = Store.scratch(spark)
    append_new_rows(inputs, reference_store)
    logs = [
        set(collect_sorted_rows(s.log.read(), *STANDING_COLUMNS))
        for s in (store, reference_store)
    ]
    assert logs[0] == logs[1]


def test_load_without_valid_calendar_preserves_gameweek_table(
    spark, built, inputs, tmp_path
):
    files_before = list_data_files(built.gameweeks)
    calendar_dir = str(tmp_path / "calendars")
    write_to_landing(
        make_df(spark, CALENDAR_DOCUMENT_SCHEMA, [(1, at("2025-09-01"), "{}")]),
        calendar_dir,
    )
    with pytest.raises(CalendarError):
        run_daily_load(replace(inputs, calendar_documents=calendar_dir), built)
    assert list_data_files(built.gameweeks) == files_before


def test_refresh_updates_open_gameweek_and_skips_late_rows(built):
    files_before = list_data_files(built.gameweeks)
    load(
        built,
        [poll(1, "2025-08-26", event_total=50), poll(2, "2025-08-21", event_total=60)],
    )
    high_water_marks = refresh_from_high_water_marks(built, built.log.read())
    gameweeks_df = with_refreshed_flag(built.gameweeks.read(), high_water_marks)
    assert collect_sorted_rows(
        gameweeks_df, "gameweek_no", "league_entry", "event_total", "refreshed"
    ) == [
        (1, 1, 1, False),
        (1, 2, 2, False),
        (1, 3, 3, False),
        (2, 1, 50, True),
        (2, 2, 2, False),
        (2, 3, 3, False),
    ]
    assert find_rewritten_partitions(built.gameweeks, files_before) == {"gameweek_no=2"}

    files_before = list_data_files(built.gameweeks)
    refresh_from_high_water_marks(built, built.log.read())
    assert list_data_files(built.gameweeks) == files_before


@pytest.mark.parametrize("loaded", ["2025-08-25", "2025-07-01"])
def test_appended_rows_with_old_load_time_are_processed(built, loaded):
    row_after_mark = poll(1, "2025-09-01", loaded, event_total=50)
    late_row = poll(2, "2025-08-21", loaded, event_total=60)
    load(built, [row_after_mark, late_row])
    refresh_from_high_water_marks(built, built.log.read())
    assert collect_sorted_rows(
        built.gameweeks.read().filter("event_total >= 50"), "event_total"
    ) == [(50,)]
    assert merge.merge_loaded_rows(built) == 1
    assert_equals_rebuild(built)


def test_store_queries_use_stored_gameweek_table(spark, built):
    def run_query(name: str, *columns: str) -> set[tuple]:
        return set(
            collect_sorted_rows(
                get_all_queries()[name](spark, built.root.uri), *columns
            )
        )

    load(
        built,
        [
            poll(1, "2025-09-01"),
            poll(1, "2025-08-24"),
            poll(9, "2025-08-20", league_id=3),
        ],
    )
    high_water_mark = at("2025-08-25")
    assert run_query("high_water_mark") == {
        (1, high_water_mark),
        (2, high_water_mark),
        (3, EPOCH),
    }
    pending_rows = run_query("rows_after_mark", "league_id", "updated_at")
    assert pending_rows == {(1, at("2025-09-01")), (3, at("2025-08-20"))}
    for name in ["latest_standings", "latest_gameweek"]:
        assert run_query(name, "league_id", "gameweek") == {(1, "GW2"), (2, "GW2")}
    assert run_query("standings_history", "gameweek") == {("GW1",), ("GW2",)}
    assert run_query("missing_gameweeks") == {(3, 1, 2, 2, "never")}


def test_merging_late_row_reassigns_best_flag(spark, built):
    files_before = list_data_files(built.gameweeks)
    late_rows = [
        poll(4, "2025-08-20", event_total=9),
        poll(1, "2025-08-19", event_total=99),
    ]
    load(built, late_rows)
    for _ in range(2):
        merge.merge_batch(
            built, built.log.read(), make_df(spark, LOG_SCHEMA, late_rows)
        )
        flags = collect_sorted_rows(
            built.gameweeks.read([1]), "league_entry", "event_total", "best_gw"
        )
        assert flags == [(1, 1, ""), (2, 2, ""), (3, 3, "best"), (4, 9, "best")]
    assert find_rewritten_partitions(built.gameweeks, files_before) == {"gameweek_no=1"}


def test_interrupted_merge_resumes_after_last_completed_batch(built, monkeypatch):
    load_times = ["2025-09-05", "2025-10-05", "2025-11-05"]
    load(
        built,
        [
            poll(10 + n, "2025-08-31", load_time)
            for n, load_time in enumerate(load_times)
        ],
    )
    original_merge_batch = merge.merge_batch
    calls = []

    def fail_on_second_batch(*args):
        calls.append(args)
        if len(calls) == 2:
            raise Stopped
        original_merge_batch(*args)

    monkeypatch.setattr(merge, "merge_batch", fail_on_second_batch)
    with pytest.raises(Stopped):
        merge.merge_loaded_rows(built)
    assert merge.merge_loaded_rows(built) == 2
    assert merge.merge_loaded_rows(built) == 0

    load(built, [poll(20, "2025-08-31", "2025-11-06")])
    assert merge.merge_loaded_rows(built) == 1
    assert_equals_rebuild(built)


def test_calendar_change_can_empty_gameweek_and_rewrites_only_affected_partitions(
    built,
):
    files_before = list_data_files(built.gameweeks)
    corrected_calendar = Calendar(
        {1: at("2025-08-14"), 2: at("2025-08-22"), 3: at("2025-08-24")}
    )
    changes_df = change_calendar(built, built.log.read(), corrected_calendar)
    assert set(collect_sorted_rows(changes_df, "gameweek_no", "change")) == {
        (2, "deleted"),
        (3, "inserted"),
    }
    assert find_rewritten_partitions(built.gameweeks, files_before) == {
        "gameweek_no=2",
        "gameweek_no=3",
    }
    assert built.calendar() == corrected_calendar
    assert_equals_rebuild(built)
    assert change_calendar(built, built.log.read(), corrected_calendar).isEmpty()


def test_retention_keeps_snapshot_exactly_at_cutoff(store):
    days = ["2025-09-01", "2025-09-02", "2025-09-12"]
    load(store, [poll(1, day) for day in days])
    report_df = expire_snapshots(store, CALENDAR, timedelta(days=10))
    assert collect_sorted_rows(report_df) == [(1, 2, 1, 2, at("2025-09-02"))]


def test_retention_does_not_change_rebuild_output(spark, store, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    store.append_to_log(dataset.log)
    expire_snapshots(store, dataset.calendar)
    assert store.log.read().count() < dataset.log.count()
    assert_same_rows(
        build_gameweek_table(store.log.read(), dataset.calendar), dataset.gameweeks
    )


def test_roster_upsert_applies_only_newer_entries(spark, store):
    def upsert(*entries: tuple) -> list[tuple]:
        rows = [
            (1, team, name, None, None, at(fetched_at))
            for team, name, fetched_at in entries
        ]
        upsert_roster(store, make_df(spark, ROSTER_SCHEMA, rows))
        return collect_sorted_rows(
            read_roster(store), "league_entry", "entry_name", "change"
        )

    upsert(*((team, "Old", "2026-05-02") for team in [1, 2, 3]))
    updates = [(1, "A", "2026-05-01"), (2, "A", "2026-05-02"), (3, None, "2026-05-03")]
    updates += [(4, "A", "2026-05-01"), (None, "A", "2026-05-03")]
    expected = [
        (1, "Old", "kept"),
        (2, "Old", "kept"),
        (3, None, "updated"),
        (4, "A", "inserted"),
    ]
    assert upsert(*updates) == expected
    assert upsert(*updates) == [(team, name, "kept") for team, name, _ in expected]


def test_consolidation_recovers_from_failure_and_rewrites_only_fragmented_partitions(
    store, monkeypatch
):
    load(store, [poll(1, "2025-08-21")])
    for _ in range(3):
        load(store, [poll(team, "2025-08-20") for team in [None, 1, 1, 2]])
    expected_rows = store.log.read().toArrow()
    files_before = list_data_files(store.log)
    original_overwrite = store.log._overwrite

    def truncate_partition_then_fail(df, *args):
        original_overwrite(df.limit(0), *args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store.log, "_overwrite", truncate_partition_then_fail)
        consolidate_files(store, rows_per_file=8)
    stats_before = consolidate_files(store, rows_per_file=8)
    assert_same_rows(store.log.read(), expected_rows)
    assert find_rewritten_partitions(store.log, files_before) == {
        "snapshot_date=2025-08-20"
    }
    assert max(
        collect_sorted_rows(daily_files(store.log.read(), stats_before), "files_after")
    ) <= (2,)

    files_before = list_data_files(store.log)
    consolidate_files(store, rows_per_file=8)
    assert list_data_files(store.log) == files_before


def test_rebuilding_new_season_does_not_rewrite_previous_season(spark, tmp_path):
    times = ["2025-05-30", "2025-06-30 23:59:59", "2025-07-01", "2025-08-20"]
    log_df = make_df(spark, LOG_SCHEMA, [poll(1, time) for time in times])
    seasons = SeasonStores(spark, str(tmp_path))
    assert seasons.read().isEmpty()
    seasons.rebuild(log_df, {2024: Calendar({38: at("2025-05-25")})})
    files_before = list_data_files(seasons.store(2024).gameweeks)
    seasons.rebuild(log_df, {2025: CALENDAR})
    assert list_data_files(seasons.store(2024).gameweeks) == files_before
    assert seasons.store(2025).calendar() == CALENDAR
    stored_rows = collect_sorted_rows(
        seasons.read(), "season", "gameweek_no", "updated_at"
    )
    assert stored_rows == [(2024, 38, at(times[1])), (2025, 1, at(times[3]))]

import json
from datetime import timedelta

import pytest

from ladderlog.catalog import get_all_queries
from ladderlog.operators.calendar import Calendar, CalendarError
from ladderlog.operators.gameweeks import (
    build_gameweek_table,
    label_latest,
    rows_after_mark,
)
from ladderlog.schemas import CALENDAR_DOCUMENT_SCHEMA, LOG_SCHEMA
from ladderlog.sources.dataset import Dataset
from ladderlog.sql_specs import load_sql_spec
from tests.awkward import write_awkward_dataset, write_table
from tests.support import (
    CALENDAR,
    assert_same_rows,
    at,
    make_df,
    poll,
    collect_sorted_rows,
    run_sql,
)


def test_gameweeks_start_at_deadline_and_last_is_open_ended(spark):
    expected = [
        (at("2025-08-15 17:59:59"), None),
        (at("2025-08-22 17:59:59"), 1),
        (at("2025-08-22 17:59:59.5"), 1),
        (at("2025-08-22 18:00"), 2),
        (at("2026-08-22 18:00"), 3),
    ]
    df = make_df(spark, "at timestamp", [(instant,) for instant, _ in expected])
    assert (
        collect_sorted_rows(df.withColumn("gameweek_no", CALENDAR.gameweek_of("at")))
        == expected
    )


def test_tied_deadlines_resolve_to_highest_gameweek():
    calendar = Calendar({3: at("2025-09-01"), 2: at("2025-09-01"), 4: at("2025-08-01")})
    assert calendar.spans == {
        4: (at("2025-08-01"), at("2025-09-01")),
        3: (at("2025-09-01"), None),
    }


def test_deadline_change_affects_own_and_previous_gameweek():
    updated_calendar = Calendar(CALENDAR.deadlines | {3: at("2025-08-29")})
    assert CALENDAR.changed_gameweeks(updated_calendar) == [2, 3]
    assert CALENDAR.changed_gameweeks(CALENDAR) == []


def test_calendar_round_trips_through_dataframe(spark):
    assert Calendar.from_frame(CALENDAR.to_frame(spark)) == CALENDAR


def test_empty_calendar_raises_error(spark):
    with pytest.raises(CalendarError):
        Calendar.from_frame(CALENDAR.to_frame(spark).limit(0))


def test_queries_match_sql_specs_with_1000_gameweeks(spark, tmp_path):
    data_dir = write_awkward_dataset(tmp_path)
    deadlines = (at("2025-08-10") + timedelta(hours=6 * n) for n in range(1_000))
    events = [
        {"id": 2 * n, "deadline_time": ts.isoformat()}
        for n, ts in enumerate(deadlines, 1)
    ]
    documents = [(1, at("2026-05-01"), json.dumps({"events": events}))]
    write_table(tmp_path, "calendar_documents", CALENDAR_DOCUMENT_SCHEMA, documents)
    for name in ["assign_gameweeks", "daily_load"]:
        assert_same_rows(
            get_all_queries()[name](spark, data_dir),
            run_sql(load_sql_spec(name), data_dir),
        )


def test_labels_all_rows_of_latest_poll_per_team(spark):
    log = [
        poll(1, "2025-08-10", total=1),
        poll(1, "2025-08-23", total=2),
        poll(1, "2025-08-25", total=3),
        poll(1, "2025-08-25", total=4),
        poll(None, "2025-08-25", total=5),
    ]
    labelled_df = label_latest(make_df(spark, LOG_SCHEMA, log), CALENDAR)
    expected = [(1, ""), (2, ""), (3, "GW2"), (4, "GW2"), (5, "")]
    assert collect_sorted_rows(labelled_df, "total", "gameweek") == expected


def test_keeps_latest_row_and_breaks_ties_by_highest_total(spark):
    log = [
        poll(1, "2025-08-23", total=9),
        *(poll(1, "2025-08-25", total=n) for n in [3, None, 4]),
    ]
    table = build_gameweek_table(make_df(spark, LOG_SCHEMA, log), CALENDAR)
    assert collect_sorted_rows(table, "gameweek", "total") == [("GW2", 4)]


def test_best_gw_is_computed_per_snapshot_not_per_gameweek(spark):
    scores = {
        "2025-08-16": {1: 5, 2: 5, 3: 3, 4: None},
        "2025-08-17": {1: 0, 5: 0},
        "2025-08-18": {6: 8, None: 9},
    }
    log = [
        poll(team, day, event_total=n)
        for day in scores
        for team, n in scores[day].items()
    ]
    table = build_gameweek_table(make_df(spark, LOG_SCHEMA, log), CALENDAR)
    expected = [(1, "best"), (2, "best"), (3, ""), (4, ""), (5, "best"), (6, "")]
    assert collect_sorted_rows(table, "league_entry", "best_gw") == expected


def test_gameweek_table_is_unaffected_by_row_order_duplicates_and_other_leagues(
    spark, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    league_df = dataset.log.filter("league_id = 2")
    duplicated_df = league_df.union(league_df).repartition(5)
    assert_same_rows(
        build_gameweek_table(duplicated_df, dataset.calendar),
        dataset.gameweeks.filter("league_id = 2"),
    )


def test_rows_after_mark_excludes_rows_at_watermark(spark):
    log = [poll(1, "2025-08-20"), poll(2, "2025-08-20 00:00:01")]
    log.append(poll(3, "2025-01-01", league_id=2))
    watermarks_df = make_df(
        spark, "league_id bigint, mark timestamp", [(1, at("2025-08-20"))]
    )
    new_rows_df = rows_after_mark(make_df(spark, LOG_SCHEMA, log), watermarks_df)
    assert collect_sorted_rows(new_rows_df, "league_entry") == [(2,), (3,)]

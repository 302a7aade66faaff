from datetime import date

import pytest
from pyspark.sql import DataFrame

from ladderlog.operators.calendar import Calendar
from ladderlog.operators.gameweeks import build_gameweek_table
from ladderlog.operators.snapshots import build_backfill_rows
from ladderlog.reports import dashboard
from ladderlog.reports.publish import format_for_display, publish_reports
from ladderlog.schemas import BACKFILL_SCHEMA, LOG_SCHEMA, ROSTER_SCHEMA
from tests.support import CALENDAR, at, make_df, poll, collect_sorted_rows

# Two gameweeks of an eleven-team league, in leaderboard order. Each tuple is
# (team id, GW1 points, GW1 rank, GW2 points, GW2 rank).
SEASON = [
    (253941, 39, 7, 70, 3),
    (253945, 49, 3, 66, 1),
    (253946, 33, 9, 36, 7),
    (253948, 40, 6, 53, 5),
    (253939, 29, 10, 28, 10),
    (253942, 27, 11, 19, 11),
    (253944, 38, 8, 27, 8),
    (253947, 76, 1, 38, 2),
    (253940, 48, 4, 29, 6),
    (253943, 51, 2, 43, 4),
    (253949, 43, 5, 15, 9),
]


@pytest.fixture
def log(spark) -> DataFrame:
    """Build log rows from SEASON, treating it as manually entered backfill records."""
    records = []
    for team, gw1_points, gw1_rank, gw2_points, gw2_rank in SEASON:
        records.append(
            (1, date(2025, 8, 22), team, gw1_points, -1, gw1_rank, gw1_rank, gw1_points)
        )
        records.append(
            (
                1,
                date(2025, 8, 30),
                team,
                gw2_points,
                gw1_rank,
                gw2_rank,
                gw2_rank,
                gw1_points + gw2_points,
            )
        )
    roster_rows = [
        (1, team, f"Team {team}", "Ada", None, at("2025-09-01")) for team, *_ in SEASON
    ]
    return build_backfill_rows(
        make_df(spark, BACKFILL_SCHEMA, records),
        make_df(spark, ROSTER_SCHEMA, roster_rows),
    )


@pytest.fixture
def table(log) -> DataFrame:
    return build_gameweek_table(log, CALENDAR).checkpoint()


def test_last_update(log):
    assert collect_sorted_rows(dashboard.last_update(log)) == [(1, at("2025-08-30"))]


def test_team_summary(table):
    summary = dashboard.team_summary(table).orderBy("position").toPandas()
    assert summary.league_entry.tolist() == [team for team, *_ in SEASON]
    assert summary.progress_points.tolist() == [2, 2, 2, 2, 0, 0, 0, -1, -1, -1, -1]
    assert summary.best_points.tolist() == [1, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0]


def test_latest_standings(table):
    columns = ["position", "gameweek", "entry_name", "total", "best_gw", "progress"]
    assert collect_sorted_rows(dashboard.latest_standings(table), *columns)[:3] == [
        (1, "GW2", "Team 253945", 115, "", "🟢⬆️"),
        (2, "GW2", "Team 253947", 114, "", "🔴⬇️"),
        (3, "GW2", "Team 253941", 109, "best", "🟢⬆️"),
    ]
    gw1_standings = collect_sorted_rows(
        dashboard.get_gameweek_standings(table, "GW1"), *columns
    )
    assert gw1_standings[0] == (1, "GW1", "Team 253947", 76, "best", "➖")


def test_history_is_numbered_oldest_first_and_displayed_newest_first(table):
    history = collect_sorted_rows(
        dashboard.standings_history(table), "display_position", "position"
    )
    assert [position for _, position in history] == [*range(12, 23), *range(1, 12)]


def test_gameweeks_sort_numerically_and_renamed_team_is_not_duplicated(spark):
    calendar = Calendar({9: at("2025-10-25"), 10: at("2025-11-01")})
    log_rows = [
        poll(1, "2025-10-26", entry_name="Old", player_name="Ada Ray"),
        poll(1, "2025-11-02", entry_name="New"),
        poll(2, "2025-10-26", entry_name="Gone"),
    ]
    gameweeks_df = build_gameweek_table(make_df(spark, LOG_SCHEMA, log_rows), calendar)
    assert collect_sorted_rows(
        dashboard.latest_standings(gameweeks_df), "gameweek", "entry_name"
    ) == [("GW10", "New")]
    names = collect_sorted_rows(
        dashboard.team_summary(gameweeks_df),
        "league_entry",
        "entry_name",
        "player_name",
    )
    assert names == [(1, "New", "Ada Ray"), (2, "Gone", None)]


def test_display_drops_unnamed_columns_and_ignores_missing_columns(spark):
    report_df = make_df(spark, "a int, b int, c int", [(1, 2, 3)]).toDF(
        "league_id", "", "rank"
    )
    assert format_for_display(report_df, [], ["league_entry"]).columns == [
        "league_id",
        "Rank",
    ]


def test_republishing_overwrites_reports(spark, log, table, tmp_path):
    publish_reports(log, table, str(tmp_path))
    manifest_df = publish_reports(log, table.where("gameweek_no = 1"), str(tmp_path))
    assert dict(collect_sorted_rows(manifest_df, "report", "report_rows")) == {
        "last_update": 1,
        "team_summary": 11,
        "latest_standings": 11,
        "standings_history": 11,
    }
    history = spark.read.parquet(str(tmp_path / "standings_history")).toPandas()
    assert history["Rank"].tolist() == list(range(1, 12))

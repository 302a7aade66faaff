"""Test audits and analytics against hand-computed results for a small season.

League 1 was not polled in gameweek 3, and lacks team 3 in gameweek 2. League 2 starts late and
stops early. League 3 was polled only before the season. Gameweek 5 has not started yet.
"""

import json
from datetime import date
from math import sqrt

import pytest

from ladderlog import schemas
from ladderlog.catalog import get_all_queries
from tests.awkward import write_table
from tests.support import CALENDAR, at, document, poll, collect_sorted_rows

DAYS = ["2025-08-20", "2025-08-27", "2025-09-05", "2025-09-14"]
GW1, GW2, GW3, GW4 = map(at, DAYS)
EARLY = at("2025-08-01")
EARLY_AGAIN = at("2025-08-02")
BEFORE_GW2 = at("2025-08-26")
AUGUST = date(2025, 8, 1)
SEPTEMBER = date(2025, 9, 1)
FETCHED_AT = at("2025-10-01")
_ = None


def make_standing(
    league, team, day, points, total, last_rank, rank, name=None, loaded=None
) -> dict:
    metrics = {
        "event_total": points,
        "total": total,
        "last_rank": last_rank,
        "rank": rank,
    }
    return poll(team, day, loaded, league_id=league, entry_name=name, **metrics)


LOG = [
    make_standing(1, 1, DAYS[0], 50, 50, _, 1, "A"),
    make_standing(1, 1, DAYS[0], 50, 50, _, 1, "A", loaded="2025-08-28"),
    make_standing(1, 2, DAYS[0], 50, 50, _, 1),
    make_standing(1, 2, DAYS[0], 40, 40, _, 1),
    make_standing(1, 3, DAYS[0], 20, 20, _, 3),
    make_standing(1, 1, "2025-08-26", 12, 62, 1, 2, "B", loaded="2025-09-02"),
    make_standing(1, 1, DAYS[1], 10, 60, 1, 2, "A"),
    make_standing(1, 2, DAYS[1], 30, 80, 1, 1),
    make_standing(1, 1, DAYS[3], 40, 130, 2, 1, "A"),
    make_standing(1, 2, DAYS[3], _, _, 1, _),
    make_standing(1, 3, DAYS[3], 40, 100, 3, 2),
    make_standing(1, _, DAYS[3], 99, _, _, _),
    make_standing(2, 4, DAYS[1], 20, 70, 3, 2),
    make_standing(2, 5, DAYS[1], 500, 500, 1, 3),
    make_standing(2, 4, DAYS[2], 5, 80, 2, 1),
    make_standing(3, 6, "2025-08-01", _, _, _, _),
    make_standing(3, 6, "2025-08-02", _, _, _, _),
]
MANAGERS = [
    (1, 1, " Ann", "LEE"),
    (1, 1, " Ann", "LEE"),
    (2, 4, "ann", "lee"),
    (1, 2, "Anne", "Lee"),
    (3, 6, "Anne", "Lee"),
    (4, 7, "Nan", "Lee"),
    (5, 8, "", "Lee"),
    (6, 9, "", "Lee"),
]
FETCHED_CALENDARS = [
    {1: "2025-08-15T18:00:00Z", 2: "2025-08-22T18:00:00Z"},
    {},
    {1: "2025-08-15T20:00:00+02:00", 3: "2025-08-27T00:00:00Z"},
    {3: "2025-08-27T00:00:00Z", 1: "2025-08-21T00:00:00Z"},
    {1: "2025-08-01T00:00:00Z", 3: "2025-08-27T00:00:00Z"},
]

EXPECTED = {
    "log_quality": [
        (1, 12, 1, 1, 1, 7, 2, 0),
        (2, 3, 0, 0, 0, 3, 0, 0),
        (3, 2, 0, 0, 0, 2, 2, 2),
    ],
    "late_row_report": [(1, 12, 2, GW1, 8 * 86_400), (2, 3, 0, _, 0), (3, 2, 0, _, 0)],
    "rank_audit": [(2, GW2, 5, 500, 3, 2, 1)],
    "score_corrections": [(1, 1, GW2, 2, BEFORE_GW2, 10, 2)],
    "missing_gameweeks": [
        (1, 3, 3, 1, "inner"),
        (2, 1, 1, 1, "leading"),
        (2, 4, 4, 1, "trailing"),
        (3, 1, 4, 4, "never"),
    ],
    "unfinished_gameweeks": [(1, 4, 3, 3, GW4)],
    "carry_over_audit": [(2, 4, 3, 5, 0)],
    "backfill_reconciliation": [
        (1, 1, 1, 50, 50, 50, 50, "equal"),
        (1, 1, 3, 90, 30, _, _, "not_logged"),
        (1, 2, 1, _, 50, 50, 50, "different"),
        (1, 2, 4, _, _, _, _, "equal"),
    ],
    "score_outliers": [(2, 5, 2, 500, 25, 10)],
    "calendar_revisions": [
        (3, 2, FETCHED_AT, "removed", at("2025-08-22 18:00"), _),
        (3, 3, FETCHED_AT, "added", _, at("2025-08-27")),
        (4, 1, FETCHED_AT, "moved", at("2025-08-15 18:00"), at("2025-08-21")),
        (5, 1, FETCHED_AT, "moved", at("2025-08-21"), at("2025-08-01")),
    ],
    "calendar_impact": [
        (1, 12, 5, 0, 0),
        (3, 8, 9, 0, 0),
        (4, 3, 9, 5, 0),
        (5, 6, 9, 0, 2),
    ],
    "entry_mismatches": [(1, 1, 2, 2, 0), (1, 1, 3, 0, 1)],
    "max_event_total": [
        *[(1, GW1, 50, 3, 2, 1), (1, BEFORE_GW2, 12, 1, 1, 1), (1, GW2, 30, 2, 1, 2)],
        *[(1, GW4, 99, 3, 0, _), (2, GW2, 500, 2, 1, 5), (2, GW3, 5, 1, 1, 4)],
        *[(3, EARLY, _, 1, 0, _), (3, EARLY_AGAIN, _, 1, 0, _)],
    ],
    "league_competitiveness": [(1, 4, 2, 30, 15, 0.75), (2, 3, 1, _, 0, 1)],
    "gameweek_movers": [
        (1, 1, 3, 0, 0, _, _, _, _),
        (1, 2, 2, 0, 1, _, _, 1, 1),
        (1, 4, 3, 2, 0, 1, 1, _, _),
        (2, 2, 2, 1, 1, 4, 1, 5, 2),
        (2, 3, 1, 1, 0, 4, 1, _, _),
    ],
    "monthly_winners": [
        (1, AUGUST, 2, 80, 2, 1),
        (1, SEPTEMBER, 1, 40, 1, 2),
        (1, SEPTEMBER, 3, 40, 1, 2),
        (2, AUGUST, 5, 500, 1, 1),
    ],
    "top_gameweek_scores": [
        *[(1, 1, 1, 1, "A", _, 50), (1, 2, 1, 2, _, _, 50), (1, 3, 1, 3, _, _, 20)],
        *[(2, 1, 2, 5, _, _, 500), (2, 2, 1, 2, _, _, 30), (2, 3, 2, 4, _, _, 20)],
        *[(2, 4, 1, 1, "A", _, 10), (3, 1, 2, 4, _, _, 5)],
        *[(4, 1, 1, 1, "A", _, 40), (4, 2, 1, 3, _, _, 40)],
    ],
    "points_rollup": [
        (band, month, leagues, teams, scores, points, points / scores)
        for band in ["1-4", "all"]
        for month, leagues, teams, scores, points in [
            ("2025-08", 2, 5, 8, 685),
            ("2025-09", 1, 2, 2, 80),
            ("all", 2, 5, 10, 765),
        ]
    ],
    "manager_leaderboard": [
        ("ann lee", 2, 2, 5, 2, 1),
        ("anne lee", 2, 2, 0, 2, 2),
        ("nan lee", 1, 1, 0, 0, 2),
    ],
    "similar_manager_names": [("ann lee", "anne lee", 2, 2)],
    "league_networks": [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ],
}

# Expected results whose rows start with a league and a team, keyed by (league, team).
EXPECTED_BY_TEAM = {
    "compact_log": {
        (1, 1): [
            (GW1, GW1, 1, 50, _, 1, _, 50),
            (BEFORE_GW2, BEFORE_GW2, 1, 12, 1, 2, _, 62),
            (GW2, GW2, 1, 10, 1, 2, _, 60),
            (GW4, GW4, 1, 40, 2, 1, _, 130),
        ],
        (1, 2): [
            (GW1, GW1, 1, 50, _, 1, _, 50),
            (GW2, GW2, 1, 30, 1, 1, _, 80),
            (GW4, GW4, 1, _, 1, _, _, _),
        ],
        (1, 3): [(GW1, GW1, 1, 20, _, 3, _, 20), (GW4, GW4, 1, 40, 3, 2, _, 100)],
        (2, 4): [(GW2, GW2, 1, 20, 3, 2, _, 70), (GW3, GW3, 1, 5, 2, 1, _, 80)],
        (2, 5): [(GW2, GW2, 1, 500, 1, 3, _, 500)],
        (3, 6): [(EARLY, EARLY_AGAIN, 2, _, _, _, _, _)],
    },
    "team_form": {
        (1, 1): [(1, 1, 50, 50, 1), (2, 2, 60, 30, 2), (4, 3, 100, 100 / 3, 1)],
        (1, 2): [(1, 1, 50, 50, 1), (2, 2, 80, 40, 1)],
        (1, 3): [(1, 1, 20, 20, 3), (4, 2, 60, 30, 2)],
        (2, 4): [(2, 1, 20, 20, 2), (3, 2, 25, 12.5, 1)],
        (2, 5): [(2, 1, 500, 500, 1)],
    },
    "progress_streaks": {(2, 4): [(2, 3, "green", 2, 2, True)]},
    "team_season_stats": {
        (1, 1): [(3, 100 / 3, 40, sqrt(1_300 / 3), 50, 1, 10, 2)],
        (1, 2): [(2, 40, 40, sqrt(200), 50, 1, 30, 2)],
        (1, 3): [(2, 30, 30, sqrt(200), 40, 4, 20, 1)],
        (2, 4): [(2, 12.5, 12.5, sqrt(112.5), 20, 2, 5, 3)],
        (2, 5): [(1, 500, 500, _, 500, 2, 500, 2)],
    },
    "rank_chart": {
        (1, 1): [([1, 2, _, 1, _], [50, 10, _, 40, _])],
        (1, 2): [([1, 1, _, _, _], [50, 30, _, _, _])],
        (1, 3): [([3, _, _, 2, _], [20, _, _, 40, _])],
        (2, 4): [([_, 2, 1, _, _], [_, 20, 5, _, _])],
        (2, 5): [([_, 3, _, _, _], [_, 500, _, _, _])],
    },
    "fill_gameweek_gaps": {
        (1, 1): [(1, 1, 0, 50, 50, 1), (2, 2, 0, 10, 60, 2), (3, 2, 1, _, 60, 2)]
        + [(4, 4, 0, 40, 130, 1)],
        (1, 2): [(1, 1, 0, 50, 50, 1), (2, 2, 0, 30, 80, 1), (3, 2, 1, _, 80, 1)]
        + [(4, 4, 0, _, _, _)],
        (1, 3): [(1, 1, 0, 20, 20, 3), (2, 1, 1, _, 20, 3), (3, 1, 1, _, 20, 3)]
        + [(4, 4, 0, 40, 100, 2)],
        (2, 4): [(2, 2, 0, 20, 70, 2), (3, 3, 0, 5, 80, 1)],
        (2, 5): [(2, 2, 0, 500, 500, 3), (3, 2, 1, _, 500, 3)],
    },
    "season_comparison": {
        (1, 1): [("both", 3, 100 / 3, 1, 2, 15, _)],
        (1, 2): [("new", 3, 40, _, 0, _, _)],
        (1, 3): [("new", 2, 30, 2, 0, _, _)],
        (1, 9): [("gone", 0, _, _, 1, _, 2)],
        (2, 4): [("new", 2, 12.5, 1, 0, _, _)],
        (2, 5): [("new", 1, 500, 3, 0, _, _)],
    },
    "progress_race": {
        (1, 1): [(1, 0, 0, 0, 1, 1), (2, 0, 1, -1, 1, 2), (4, 1, 1, 1, 1, 2)],
        (1, 2): [(1, 0, 0, 0, 1, 2), (2, 0, 0, 0, 2, 1), (4, 0, 0, 0, 2, 3)],
        (1, 3): [(1, 0, 0, 0, 0, 3), (4, 1, 0, 2, 0, 1)],
        (2, 4): [(2, 1, 0, 2, 0, 1), (3, 2, 0, 4, 1, 1)],
        (2, 5): [(2, 0, 1, -1, 1, 2)],
    },
    "leader_spells": {
        (1, 1): [(1, 1, 1, 0), (4, 4, 1, 30)],
        (1, 2): [(1, 2, 2, 20)],
        (2, 4): [(3, 3, 1, _)],
        (2, 5): [(2, 2, 1, 430)],
    },
    "all_play_record": {
        (1, 1): [(3, 1, 2, 1, 0.5)],
        (1, 2): [(2, 2, 1, 0, 2.5 / 3)],
        (1, 3): [(2, 0, 1, 2, 0.5 / 3)],
        (2, 4): [(2, 0, 0, 1, 0)],
        (2, 5): [(1, 1, 0, 0, 1)],
    },
    "rival_head_to_head": {(1, 3): [(1, 30, 0, 1, 1)]},
    "overall_ranking": {
        (1, 1): [(1, 50, 1, 3, _), (2, 60, 4, 4, -3), (4, 130, 1, 2, _)],
        (1, 2): [(1, 50, 1, 3, _), (2, 80, 2, 4, -1)],
        (1, 3): [(1, 20, 3, 3, _), (4, 100, 2, 2, _)],
        (2, 4): [(2, 70, 3, 4, _), (3, 80, 1, 1, 2)],
        (2, 5): [(2, 500, 1, 4, _)],
    },
    "team_name_history": {
        (1, 1): [(1, "A", GW1, BEFORE_GW2), (2, "B", BEFORE_GW2, GW2), (3, "A", GW2, _)]
    },
    "roster_changes": {
        (1, 3): [(2, 1, "left"), (4, 2, "joined")],
        (2, 5): [(3, 2, "left")],
    },
    "settle_gameweeks": {
        (1, 1): [(1, 50, 1, 50, "confirmed"), (2, 60, 2, 10, "provisional")]
        + [(3, 90, 2, 30, "recovered"), (4, 130, 1, 40, "provisional")],
        (1, 2): [(1, 50, 1, 50, "confirmed"), (2, 80, 1, 30, "provisional")]
        + [(4, _, _, _, "provisional")],
        (1, 3): [(1, 20, 3, 20, "provisional"), (3, 60, 3, _, "recovered")]
        + [(4, 100, 2, 40, "provisional")],
        (2, 4): [(1, 50, 3, 50, "recovered"), (2, 75, 2, 25, "corrected")]
        + [(3, 80, 1, 5, "provisional")],
        (2, 5): [(1, 0, 1, 0, "recovered"), (2, 500, 3, 500, "provisional")],
    },
}
EXPECTED |= {
    name: [(*team_key, *row) for team_key, rows in rows_by_team.items() for row in rows]
    for name, rows_by_team in EXPECTED_BY_TEAM.items()
}


@pytest.fixture(scope="module")
def season(tmp_path_factory) -> str:
    def make_backfill_row(
        day: str, team: int, points: int | None, total: int | None
    ) -> dict:
        return make_standing(1, team, day, points, total, _, _) | {
            "as_of": date.fromisoformat(day)
        }

    def make_archive_row(
        team: int, gameweek: str, points: int | None, rank: int | None
    ) -> dict:
        row = make_standing(1, team, "2025-03-01", points, _, _, rank)
        return row | {"gameweek": gameweek, "update_text": "2025-03-01T00:00:00Z"}

    def make_calendar_json(deadlines: dict[int, str]) -> str:
        return json.dumps(
            {"events": [{"id": n, "deadline_time": t} for n, t in deadlines.items()]}
        )

    backfill_rows = [
        make_backfill_row("2025-08-15", 3, 1, 1),
        make_backfill_row("2025-08-16", 1, 45, 45),
    ]
    backfill_rows += [
        make_backfill_row("2025-08-21", 1, 50, 50),
        make_backfill_row("2025-08-22", 2, 50, _),
    ]
    backfill_rows += [
        make_backfill_row("2025-09-01", 1, 30, 90),
        make_backfill_row("2025-09-15", 2, _, _),
    ]
    archive_rows = [
        make_archive_row(1, "GW1", 10, 4),
        make_archive_row(1, "GW2", 20, _),
        make_archive_row(9, "GW1", _, 2),
    ]
    deadlines = CALENDAR.deadlines | {
        4: at("2025-09-13 10:00"),
        5: at("2025-09-20 10:00"),
    }
    rosters = [
        (league, team, _, first, last, FETCHED_AT)
        for league, team, first, last in MANAGERS
    ]
    calendar_docs = [
        (n, FETCHED_AT, make_calendar_json(calendar))
        for n, calendar in enumerate(FETCHED_CALENDARS, start=1)
    ]
    payload = {
        "standings": [{"league_entry": team} for team in [1, 2, 2]],
        "league_entries": [{"id": team} for team in [1, 3]],
    }
    league_docs = [document(1, "2025-10-01", payload=json.dumps(payload))] * 2

    data_dir = tmp_path_factory.mktemp("worked")
    write_table(data_dir, "standings_log", schemas.LOG_SCHEMA, LOG)
    write_table(
        data_dir, "gameweek_deadlines", schemas.DEADLINE_SCHEMA, deadlines.items()
    )
    write_table(data_dir, "backfill_records", schemas.BACKFILL_SCHEMA, backfill_rows)
    write_table(data_dir, "season_archive", schemas.ARCHIVE_SCHEMA, archive_rows)
    write_table(data_dir, "league_rosters", schemas.ROSTER_SCHEMA, rosters)
    write_table(
        data_dir, "calendar_documents", schemas.CALENDAR_DOCUMENT_SCHEMA, calendar_docs
    )
    write_table(
        data_dir, "league_documents", schemas.LEAGUE_DOCUMENT_SCHEMA, league_docs
    )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, season, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXPECTED[name]
    ]
    assert collect_sorted_rows(get_all_queries()[name](spark, season)) == expected


def test_standings_as_of_september(spark, season):
    rows = collect_sorted_rows(get_all_queries()["standings_as_of"](spark, season))
    assert len(rows) == 10 * 6
    assert [row[2:] for row in rows if row[0] == at("2025-09-01")] == [
        *[(1, GW2, 60, 2), (2, GW2, 80, 1), (3, GW1, 20, 3)],
        *[(4, GW2, 70, 2), (5, GW2, 500, 3), (6, EARLY_AGAIN, _, _)],
    ]

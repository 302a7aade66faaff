"""A small synthetic edge-case dataset. All data, including the malformed payloads, is generated.

Values have low cardinality and are often null, so ties and missing values are common. Timestamps
cluster around deadlines, midnight and DST transitions, and one league has over a third of the rows.
"""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from ladderlog import schemas
from tests.support import make_arrow_table, at

# Gameweek numbers have gaps, two share a deadline, and one starts before a lower-numbered one.
DEADLINES = {
    1: at("2025-08-15 18:00"),
    2: at("2025-08-22 18:00"),
    3: at("2025-08-31 00:00"),
    4: at("2025-10-01 01:00"),
    5: at("2025-10-01 01:00"),
    9: at("2025-11-02 04:00"),
    10: at("2025-11-02 09:00"),
    19: at("2025-12-31 23:30"),
    28: at("2026-02-28 10:00"),
    30: at("2026-03-08 05:30"),
    29: at("2026-03-14 12:00"),
    31: at("2026-04-11 10:00"),
    38: at("2026-07-01 12:00"),
}
TEAMS = {
    1: [1_000 * n for n in range(1, 25)],
    2: [1, 2, 3, 4, 5, 6, 7, 8, 9],
    3: [1, 2, 3, 4, 5],
    4: [-7, 2**40],
    5: [11],
    6: [None],
    7: [21, 22, 23],
    8: [31, 32, 33],
}
TEAM_NAMES = [
    None,
    "",
    " ",
    "null",
    "Otters",
    " otters ",
    'Z, "b" \\',
    "a\nb",
    "é",
    "🦦",
    "～",
]
FIRST_NAMES = [
    None,
    "",
    "Ada",
    "ADA ",
    "Adda",
    "Ida",
    "da",
    "Aad",
    "Ad🦦",
    "Åda",
    "Bo",
    "Cy",
]
LAST_NAMES = [None, " ", "Ray", "Rae", "Lee", "Ray"]
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def write_awkward_dataset(output_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    tables = {
        "standings_log": (schemas.LOG_SCHEMA, _generate_log(rng)),
        "league_documents": (schemas.LEAGUE_DOCUMENT_SCHEMA, _generate_documents(rng)),
        "league_rosters": (schemas.ROSTER_SCHEMA, _generate_rosters(rng)),
        "backfill_records": (schemas.BACKFILL_SCHEMA, _generate_backfill(rng)),
        "season_archive": (schemas.ARCHIVE_SCHEMA, _generate_archive(rng)),
    }
    for name, (schema, rows) in tables.items():
        rows += rng.sample(rows, len(rows) // 8)
        rng.shuffle(rows)
        write_table(output_dir, name, schema, rows)
    write_table(
        output_dir, "gameweek_deadlines", schemas.DEADLINE_SCHEMA, DEADLINES.items()
    )
    write_table(
        output_dir,
        "calendar_documents",
        schemas.CALENDAR_DOCUMENT_SCHEMA,
        _generate_calendars(rng),
    )
    return str(output_dir)


def write_table(output_dir: Path, name: str, schema: str, rows) -> None:
    pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")


def _random_standing(rng: Random, team_id: int | None) -> dict:
    metrics = {
        name: rng.choice([None, 1, 1, 2, 2, 3, 4]) for name in schemas.METRIC_COLUMNS
    }
    metrics["event_total"] = rng.choice([None, -2, 0, 0, 1, 2, 2, 3, 3, 4, 40])
    return {"league_entry": team_id if rng.random() < 0.95 else None, **metrics}


def _random_names(rng: Random) -> dict:
    return {name: rng.choice(TEAM_NAMES) for name in schemas.NAME_COLUMNS}


def _random_entry(rng: Random, team_id: int | None) -> dict:
    return {
        "id": team_id,
        "entry_name": rng.choice(TEAM_NAMES),
        "player_first_name": rng.choice(FIRST_NAMES),
        "player_last_name": rng.choice(LAST_NAMES),
    }


def _sample_teams(rng: Random, league_id: int) -> list[int | None]:
    """Sample a league's team IDs with replacement, so some are missing and some are duplicated."""
    team_ids = TEAMS.get(league_id, [91, 92])
    return rng.choices(team_ids, k=len(team_ids) + 1)


def _poll_times() -> list[datetime]:
    offsets = [-SECOND, 0 * SECOND, 3 * DAY, 11 * DAY, 19 * DAY + SECOND]
    return sorted(
        {
            deadline + offset
            for deadline in list(DEADLINES.values())[:-1]
            for offset in offsets
        }
    )


def _generate_log(rng: Random) -> list[dict]:
    poll_times = _poll_times()
    polls_by_league = {league_id: rng.sample(poll_times, 30) for league_id in TEAMS}
    polls_by_league |= {5: poll_times[20:40:4], 7: poll_times[:1], 8: poll_times[-4:]}
    rows = []
    for league_id, polls in polls_by_league.items():
        for updated_at in polls:
            for team_id in _sample_teams(rng, league_id):
                row = {
                    "league_id": league_id,
                    **_random_standing(rng, team_id),
                    **_random_names(rng),
                }
                for offset in rng.choices(
                    [0 * HOUR, 0 * HOUR, HOUR], k=rng.choice([1, 1, 2])
                ):
                    delay = rng.choice(
                        [SECOND / 2, HOUR, HOUR, HOUR, 3 * DAY + HOUR, 60 * DAY]
                    )
                    polled_at = updated_at + offset * (league_id != 7)
                    rows.append(
                        row | {"updated_at": polled_at, "loaded_at": polled_at + delay}
                    )
    return rows


def _random_payload(rng: Random, league_id: int) -> str | None:
    body = {
        "standings": [
            _random_standing(rng, team_id) for team_id in _sample_teams(rng, league_id)
        ],
        "league_entries": [
            _random_entry(rng, team_id) for team_id in _sample_teams(rng, league_id)
        ],
        rng.choice(["note", "Standings", 'a "key"', ""]): rng.choice(
            [None, True, False, 1.5, -3, "7", "true", "{}", [], {"standings": [1]}]
        ),
    }
    del body["standings"][0][rng.choice(schemas.METRIC_COLUMNS)]
    if rng.random() < 0.6:
        text = json.dumps(
            body, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        return f"\n {text}\t\n" if league_id % 2 else text
    valid_json = json.dumps(body)
    invalid_overrides = [
        *(
            {"standings": value}
            for value in [None, [], "[1]", {"rank": 1}, [None], [3], [[]]]
        ),
        *(
            {"standings": [{"total": value}]}
            for value in ["1", "", 1.5, True, [1], 2**63]
        ),
        *(
            {"league_entries": [{"entry_name": value}]}
            for value in [5, False, {}, ["x"]]
        ),
        {"league_entries": [], "standings": [{"total": "pending"}]},
    ]
    malformed = [
        None,
        "",
        "<html>",
        '"wait"',
        "null",
        "{}",
        valid_json[:-1],
        f"{valid_json} x",
        f"[{valid_json}]",
    ]
    return rng.choice(
        [*malformed, *(json.dumps(body | override) for override in invalid_overrides)]
    )


def _generate_documents(rng: Random) -> list[tuple]:
    base_times = [
        *_poll_times()[-12::3],
        at("2026-05-09 23:30"),
        at("2026-07-01 11:30"),
    ]
    offsets = [0 * SECOND, SECOND / 3, HOUR / 2, HOUR, HOUR + SECOND / 1_000_000]
    delays = [SECOND, SECOND, DAY, DAY + SECOND / 1_000_000, 50 * DAY]
    rows = []
    for fetch_id in range(260):
        league_id = rng.choice([1, 2, 3, 4, 6, 9])
        fetched_at = rng.choice(base_times) + rng.choice(offsets)
        status = rng.choice([200, 200, 200, 200, 503, None])
        landed_at = fetched_at + rng.choice(delays)
        rows.append(
            (
                fetch_id,
                league_id,
                fetched_at,
                landed_at,
                status,
                _random_payload(rng, league_id),
            )
        )
    # League 8 has no early history, and only a few documents contain its team names.
    for fetch_id, fraction, team_ids in [
        (300, 0.9, [31]),
        (301, 0.9, [31, 31, 32]),
        (302, 0.1, [33]),
    ]:
        entries = [
            _random_entry(Random(fetch_id + i), team_id)
            for i, team_id in enumerate([*team_ids, None])
        ]
        body = json.dumps(
            {"standings": [{"league_entry": 31}], "league_entries": entries}
        )
        rows.append(
            (fetch_id, 8, base_times[0] + fraction * SECOND, base_times[-1], 200, body)
        )
    return rows


def _generate_rosters(rng: Random) -> list[dict]:
    fetch_times = [at("2026-04-01"), at("2026-07-01 12:30"), at("2026-08-01")]
    return [
        {
            "league_id": league_id,
            **_random_entry(rng, team_id),
            "fetched_at": rng.choice(fetch_times),
        }
        for league_id in [1, 2, 4, 5, 6, 8, *range(20, 45)]
        for team_id in _sample_teams(rng, league_id)[: 1 if league_id >= 30 else None]
    ]


def _generate_backfill(rng: Random) -> list[dict]:
    early = [date(2025, 8, 1), date(2025, 8, 23), date(2025, 8, 25), date(2025, 8, 31)]
    late = [date(2025, 9, 1), date(2025, 11, 2)]
    return [
        {
            "league_id": league_id,
            "as_of": as_of,
            **_random_standing(rng, team_id),
            "last_rank": last_rank,
        }
        for league_id, dates in {
            1: early,
            2: early + late,
            5: early,
            8: late,
            10: early[-1:],
        }.items()
        for as_of in dates
        for team_id in _sample_teams(rng, league_id)
        for last_rank in [rng.choice([-1, None, 1, 3])]
    ]


def _generate_archive(rng: Random) -> list[dict]:
    timestamps = [
        *["2025-03-14T21:15:14Z", "2025-03-15 04:15:14+07", "2025-03-14T21:15:15+00:00"]
        * 4,
        *["2025-03-14 20:00:00-03:30", "2025-03-15T01:00:00+05:30"] * 4,
        *[
            None,
            "",
            "NaT",
            "2025-02-30T10:00:00Z",
            "2025-03-14T24:00:00Z",
            "2025-03-14",
        ],
        *["2025-03-16T21:15:14", " 2025-03-16T21:15:14Z", "2025-03-16T21:15:14Z\n"],
    ]
    labels = ["GW1", "GW01", "GW9", "GW10"] * 4
    labels += [None, "GW", "gw2", "GW2\n", "GW٣", "GW1234567890"]
    return [
        {"league_id": league_id, **_random_standing(rng, team_id), **_random_names(rng)}
        | {"update_text": rng.choice(timestamps), "gameweek": rng.choice(labels)}
        for league_id in [2, 3, 11]
        for team_id in _sample_teams(rng, league_id) * 15
    ]


def _generate_calendars(rng: Random) -> list[tuple]:
    def build_payload(
        deadlines: dict[int, datetime], *extra_events: dict | None
    ) -> str:
        tz = timezone(rng.choice([0, 1, -3.5]) * HOUR)
        events = [
            {"id": gameweek, "deadline_time": deadline.astimezone(tz).isoformat()}
            for gameweek, deadline in rng.sample(
                list(deadlines.items()), len(deadlines)
            )
        ]
        return json.dumps({"events": [*events, *extra_events]})

    corrected_deadlines = DEADLINES | {
        2: at("2025-08-26"),
        4: at("2025-09-10"),
        20: at("2026-01-05"),
    }
    del corrected_deadlines[9]
    payloads = [
        build_payload(
            {gameweek: deadline - 365 * DAY for gameweek, deadline in DEADLINES.items()}
        ),
        build_payload(DEADLINES),
        None,
        build_payload(DEADLINES),
        build_payload({gameweek: DEADLINES[gameweek] for gameweek in [19, 28]}),
        build_payload(corrected_deadlines),
        build_payload(DEADLINES)[:-5],
        build_payload({}),
        build_payload(DEADLINES, None),
        build_payload(DEADLINES, {"id": 1, "deadline_time": "2025-08-15T18:00:00Z"}),
        build_payload(DEADLINES, {"id": "40", "deadline_time": "2026-08-15T18:00:00Z"}),
        build_payload(DEADLINES, {"id": 40, "deadline_time": "2026-08-15T18:00:00"}),
        build_payload(DEADLINES, {"id": 40, "deadline_time": None}),
    ]
    return [
        (100 + i, at("2025-08-01") + i // 2 * DAY, payload)
        for i, payload in enumerate(payloads)
    ]

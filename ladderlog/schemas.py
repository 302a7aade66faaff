"""Column groups and table schemas shared across jobs."""

LEAGUE_KEY = ["league_id"]
TEAM_KEY = ["league_id", "league_entry"]
SNAPSHOT_KEY = ["league_id", "updated_at"]
TEAM_POLL_KEY = [*TEAM_KEY, "updated_at"]
TEAM_GAMEWEEK_KEY = [*TEAM_KEY, "gameweek_no"]
LEAGUE_GAMEWEEK_KEY = ["league_id", "gameweek_no"]

METRIC_COLUMNS = ["event_total", "last_rank", "rank", "rank_sort", "total"]
NAME_COLUMNS = ["entry_name", "player_name"]
ENTRY_NAME_COLUMNS = ["entry_name", "player_first_name", "player_last_name"]
FLAG_COLUMNS = ["best_gw", "progress"]

# Columns recorded for each team in each poll.
STANDING_COLUMNS = [*TEAM_KEY, *METRIC_COLUMNS, *NAME_COLUMNS, "updated_at"]
GAMEWEEK_STANDING_COLUMNS = [
    *TEAM_GAMEWEEK_KEY,
    "gameweek",
    *METRIC_COLUMNS,
    *NAME_COLUMNS,
    "updated_at",
    *FLAG_COLUMNS,
]


def typed(columns: list[str], data_type: str) -> str:
    """Return a DDL fragment for columns that share a data type."""
    return ", ".join(f"{column} {data_type}" for column in columns)


TEAM_FIELDS = (
    f"{typed([*TEAM_KEY, *METRIC_COLUMNS], 'bigint')}, {typed(NAME_COLUMNS, 'string')}"
)

STANDING_SCHEMA = f"{TEAM_FIELDS}, updated_at timestamp"
LOG_SCHEMA = f"{STANDING_SCHEMA}, loaded_at timestamp"
GAMEWEEK_SCHEMA = (
    f"{typed(TEAM_GAMEWEEK_KEY, 'bigint')}, gameweek string, {typed(METRIC_COLUMNS, 'bigint')}, "
    f"{typed(NAME_COLUMNS, 'string')}, updated_at timestamp, {typed(FLAG_COLUMNS, 'string')}"
)
DEADLINE_SCHEMA = "gameweek_no bigint, deadline_time timestamp"
LEAGUE_DOCUMENT_SCHEMA = (
    "fetch_id bigint, league_id bigint, fetched_at timestamp, landed_at timestamp, "
    "http_status int, payload string"
)
CALENDAR_DOCUMENT_SCHEMA = "calendar_id bigint, fetched_at timestamp, payload string"
ROSTER_SCHEMA = f"league_id bigint, id bigint, {typed(ENTRY_NAME_COLUMNS, 'string')}, fetched_at timestamp"
BACKFILL_SCHEMA = f"league_id bigint, as_of date, league_entry bigint, {typed(METRIC_COLUMNS, 'bigint')}"
ARCHIVE_SCHEMA = f"{TEAM_FIELDS}, update_text string, gameweek string"

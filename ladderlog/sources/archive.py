"""Import last season's standings from a legacy store with string timestamps and gameweeks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.labels import gameweek_number
from ladderlog.functions.times import parse_instant
from ladderlog.operators.gameweeks import deduplicate_team_gameweeks
from ladderlog.schemas import (
    ARCHIVE_SCHEMA,
    NAME_COLUMNS,
    METRIC_COLUMNS,
    STANDING_COLUMNS,
    TEAM_GAMEWEEK_KEY,
    typed,
)
from ladderlog.sources.store import Store
from ladderlog.sources.table import TableLayout

PAST_SEASON = TableLayout(
    "past_season",
    f"{typed([*TEAM_GAMEWEEK_KEY, *METRIC_COLUMNS], 'bigint')}, {typed(NAME_COLUMNS, 'string')}, "
    "updated_at timestamp",
)
QUARANTINE = TableLayout(
    "quarantine/season_archive", f"{ARCHIVE_SCHEMA}, reason string"
)

# Legacy timestamps use `T` or a space as the separator, and offsets with or without minutes.
_ARCHIVE_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(Z|[+-]\d\d(:\d\d)?)"


def parse_archive(archive: DataFrame) -> DataFrame:
    """Add `gameweek_no`, `updated_at` and, for invalid rows, a rejection `reason`."""
    parsed_df = archive.withColumns(
        {
            "gameweek_no": gameweek_number("gameweek"),
            "updated_at": parse_instant("update_text", _ARCHIVE_TIMESTAMP_PATTERN),
        }
    )
    rejection_reason = (
        F.when(F.isnull("league_entry"), "no_team")
        .when(F.isnull("gameweek_no"), "bad_gameweek")
        .when(F.isnull("updated_at"), "bad_time")
    )
    return parsed_df.withColumn("reason", rejection_reason)


def deduplicate_archive(archive: DataFrame) -> DataFrame:
    """Return the latest valid row per team and gameweek, by parsed timestamp, not raw string."""
    valid_df = parse_archive(archive).filter(F.isnull("reason"))
    return deduplicate_team_gameweeks(
        valid_df.drop("update_text", "gameweek", "reason")
    )


def extract_archived_polls(archive: DataFrame, store: Store) -> DataFrame:
    """Convert rows to polls, ignoring gameweek labels. Quarantine rows with invalid timestamps."""
    parsed_df = parse_archive(archive)
    has_timestamp = F.isnotnull("updated_at")
    rejected_df = parsed_df.filter(~has_timestamp).withColumn(
        "reason", F.lit("bad_time")
    )
    store.table(QUARANTINE).replace(rejected_df)
    return parsed_df.filter(has_timestamp).select(*STANDING_COLUMNS)


def import_archive(archive: DataFrame, store: Store) -> DataFrame:
    """Write the season to its own table, quarantine invalid rows, and return the stored table."""
    store.table(QUARANTINE).replace(
        parse_archive(archive).filter(F.isnotnull("reason"))
    )
    season_table = store.table(PAST_SEASON)
    season_table.replace(deduplicate_archive(archive))
    return season_table.read()

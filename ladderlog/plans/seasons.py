"""Manage multiple seasons, each in a separate store with its own calendar and gameweek table.

Gameweek numbers reset every year. With a single calendar, older polls would be dropped, or the
following season's polls would be assigned to the last gameweek.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlog.functions.times import from_micros, utc_day
from ladderlog.operators.calendar import Calendar
from ladderlog.operators.log import filter_by_time_ranges
from ladderlog.operators.ordering import first_per_group
from ladderlog.plans.rebuild import rebuild_gameweeks
from ladderlog.schemas import GAMEWEEK_SCHEMA
from ladderlog.sources.files import SharedPath
from ladderlog.sources.league_documents import filter_valid_documents
from ladderlog.sources.store import Store

# A season begins on the first day of this month, in UTC, and is identified by its start year.
SEASON_START_MONTH = 7

_PREFIX = "season-"


class SeasonStores:
    """A directory with one store per season, such as `season-2025`."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.root = SharedPath(spark, root_dir)

    def store(self, season: int) -> Store:
        return Store(self.spark, (self.root / f"{_PREFIX}{season}").uri)

    def rebuild(self, polls: DataFrame, calendars: dict[int, Calendar]) -> None:
        """Rebuild each season in `calendars` from its polls, leaving other seasons untouched."""
        for season, calendar in calendars.items():
            time_range = tuple(
                datetime(season + offset, SEASON_START_MONTH, 1, tzinfo=UTC)
                for offset in (0, 1)
            )
            rebuild_gameweeks(
                self.store(season), filter_by_time_ranges(polls, [time_range]), calendar
            )

    def read(self) -> DataFrame:
        """Union the gameweek tables of all stored seasons, adding a `season` column."""
        names = (child.name for child in self.root.children())
        seasons = (
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )
        season_dfs = (
            self.store(year).gameweeks.read().select(F.lit(year), "*")
            for year in seasons
        )
        empty_df = self.spark.createDataFrame(
            [], f"season bigint, {GAMEWEEK_SCHEMA}"
        ).limit(0)
        return reduce(lambda acc, df: acc.union(df), season_dfs, empty_df)


def get_season_calendars(validated_df: DataFrame) -> dict[int, Calendar]:
    """Return the latest valid calendar per season. The first deadline determines the season."""
    first_day = utc_day(F.array_min("events.deadline_time"))
    season = F.year(F.add_months(first_day, 1 - SEASON_START_MONTH))
    valid_df = filter_valid_documents(validated_df).withColumn("season", season)
    latest_df = first_per_group(
        valid_df, ["season"], [F.desc("fetched_at"), F.desc("calendar_id")]
    )
    events_df = latest_df.select("season", F.inline("events"))

    deadlines_by_season: dict[int, dict[int, datetime]] = {}
    deadline_rows = events_df.select(
        "season", "gameweek_no", F.unix_micros("deadline_time")
    ).collect()
    for year, gameweek_no, deadline_micros in sorted(deadline_rows):
        deadlines_by_season.setdefault(year, {})[gameweek_no] = from_micros(
            deadline_micros
        )
    return {
        year: Calendar(deadlines) for year, deadlines in deadlines_by_season.items()
    }

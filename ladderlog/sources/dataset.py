"""Read-only access to a dataset: a directory of input tables, each at `<name>.parquet`."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlog import schemas
from ladderlog.functions.labels import gameweek_number
from ladderlog.operators.calendar import Calendar
from ladderlog.operators.gameweeks import (
    build_gameweek_table,
    filter_gameweek,
    deduplicate_team_gameweeks,
    build_last_gameweek_rows,
    assign_team_gameweeks,
)
from ladderlog.operators.log import filter_by_time_ranges
from ladderlog.sources.files import SharedPath
from ladderlog.sources.store import Store
from ladderlog.workspace import materialize


@dataclass(frozen=True)
class Dataset:
    """Reads each table with its declared schema. A store can also be read as a dataset."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        if not SharedPath(self.spark, self.folder).exists():
            raise FileNotFoundError(f"there is no dataset at {self.folder}")

    @cached_property
    def log(self) -> DataFrame:
        """The snapshot log. A missing log reads as empty in a store and raises otherwise."""
        if not (self.has("standings_log") or self.is_store):
            raise FileNotFoundError(f"there is no log at {self.path('standings_log')}")
        return self.log_so_far

    @cached_property
    def log_so_far(self) -> DataFrame:
        """The snapshot log, or an empty DataFrame before the first load."""
        if not self.has("standings_log"):
            return self.spark.createDataFrame([], schemas.LOG_SCHEMA)
        return self._read("standings_log", schemas.LOG_SCHEMA).drop("snapshot_date")

    @cached_property
    def league_documents(self) -> DataFrame:
        return self._read("league_documents", schemas.LEAGUE_DOCUMENT_SCHEMA)

    @cached_property
    def calendar_documents(self) -> DataFrame:
        return self._read("calendar_documents", schemas.CALENDAR_DOCUMENT_SCHEMA)

    @cached_property
    def rosters(self) -> DataFrame:
        return self._read("league_rosters", schemas.ROSTER_SCHEMA)

    @cached_property
    def backfill_records(self) -> DataFrame:
        return self._read("backfill_records", schemas.BACKFILL_SCHEMA)

    @cached_property
    def season_archive(self) -> DataFrame:
        return self._read("season_archive", schemas.ARCHIVE_SCHEMA)

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar.from_frame(
            self._read("gameweek_deadlines", schemas.DEADLINE_SCHEMA)
        )

    @cached_property
    def is_store(self) -> bool:
        """Whether a stored gameweek table exists. If so, all gameweek views below read from it."""
        return self.has("gameweek_standings")

    @cached_property
    def gameweeks(self) -> DataFrame:
        """The gameweek table, read from storage if present and otherwise derived from the log."""
        if self.is_store:
            return Store(self.spark, self.folder).gameweeks.read()
        return build_gameweek_table(self.log, self.calendar)

    @cached_property
    def nameless_gameweeks(self) -> DataFrame:
        """`gameweeks` without the name columns, which account for most of the log's size."""
        if self.is_store:
            return self.gameweeks.drop(*schemas.NAME_COLUMNS)
        return build_gameweek_table(self.log.drop(*schemas.NAME_COLUMNS), self.calendar)

    @cached_property
    def points(self) -> DataFrame:
        """`event_total` and `total` per team and gameweek. Cheaper than `nameless_gameweeks`."""
        columns = [*schemas.TEAM_GAMEWEEK_KEY, "event_total", "total"]
        polls = self.gameweek_polls.select(*columns, "updated_at")
        return (polls if self.is_store else deduplicate_team_gameweeks(polls)).select(
            *columns
        )

    @cached_property
    def gameweek_polls(self) -> DataFrame:
        """The gameweek rows, possibly including older polls for the same team and gameweek.

        Sufficient to find the recorded gameweeks and their latest timestamps, and needs no shuffle.
        """
        return (
            self.gameweeks
            if self.is_store
            else assign_team_gameweeks(self.log, self.calendar)
        )

    @cached_property
    def latest_rows(self) -> DataFrame:
        """Gameweek rows that include at least each team's latest. Reusable without recomputation."""
        if self.is_store:
            return self.gameweeks
        return materialize(build_last_gameweek_rows(self.log, self.calendar))

    def gameweek(self, label: str) -> DataFrame:
        """Return the rows for a gameweek label such as `GW7`, without scanning other gameweeks."""
        if self.is_store:
            return filter_gameweek(self.gameweeks, label)
        (target_no,) = self.spark.range(1).select(gameweek_number(F.lit(label))).first()
        time_ranges = [
            span
            for gameweek_no, span in self.calendar.spans.items()
            if gameweek_no == target_no
        ]
        return build_gameweek_table(
            filter_by_time_ranges(self.log, time_ranges), self.calendar
        )

    def reusable(self, view_df: DataFrame) -> DataFrame:
        """Materialize a view of the gameweek table, unless it reads from the stored table."""
        return view_df if self.is_store else materialize(view_df)

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def has(self, table_name: str) -> bool:
        return SharedPath(self.spark, self.path(table_name)).exists()

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))

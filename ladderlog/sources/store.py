"""A store: the folder that holds one season's tables."""

from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlog.functions.times import utc_day
from ladderlog.operators.calendar import Calendar
from ladderlog.schemas import (
    DEADLINE_SCHEMA,
    FLAG_COLUMNS,
    GAMEWEEK_SCHEMA,
    LOG_SCHEMA,
    TEAM_KEY,
    typed,
)
from ladderlog.sources.files import SharedPath
from ladderlog.sources.table import TableLayout, Table
from ladderlog.workspace import new_scratch_path

LOG = TableLayout(
    "standings_log",
    f"{LOG_SCHEMA}, append_id bigint, fetch_id bigint, {typed(FLAG_COLUMNS, 'string')}",
    partition="snapshot_date",
    day_of="updated_at",
    sort=("league_id", "updated_at"),
    optional=("fetch_id", *FLAG_COLUMNS),
)
GAMEWEEKS = TableLayout(
    "gameweek_standings", GAMEWEEK_SCHEMA, partition="gameweek_no", sort=tuple(TEAM_KEY)
)
DEADLINES = TableLayout("gameweek_deadlines", DEADLINE_SCHEMA)


def load_month() -> Column:
    """Return the first day of the UTC month in which a log row was loaded."""
    return F.trunc(utc_day("loaded_at"), "month")


class Store:
    """Holds the log, the gameweek table, the calendar used to build it, and job-specific tables.

    Gameweek numbers do not include the year, so each season needs a separate store.
    """

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.root = SharedPath(spark, root_dir)
        self.log = self.table(LOG)
        self.gameweeks = self.table(GAMEWEEKS)
        self.deadlines = self.table(DEADLINES)
        self._begun_appends = self.root / "_appends" / "begun"
        self._finished_appends = self.root / "_appends" / "finished"
        self._merged = self.root / "_appends" / "merged"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return a new, empty store in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def table(self, layout: TableLayout) -> Table:
        return Table(self.root, layout)

    def calendar(self) -> Calendar:
        """Return the calendar used to build the gameweek table."""
        return Calendar.from_frame(self.deadlines.read())

    def append_to_log(self, df: DataFrame) -> int:
        """Append rows to the log with the next `append_id` and return that ID.

        Creates the log if needed. A missing `loaded_at` column defaults to the current timestamp.
        """
        if "loaded_at" not in df.columns:
            df = df.withColumn("loaded_at", F.current_timestamp())
        append_id = _max_marker_number(self._begun_appends) + 1
        (self._begun_appends / str(append_id)).touch()
        self.log.create()
        is_late = ~utc_day("loaded_at").eqNullSafe(utc_day("updated_at"))
        self.log.append_bulk(df.withColumn("append_id", F.lit(append_id)), is_late)
        (self._finished_appends / str(append_id)).touch()
        return append_id

    def last_append(self) -> int:
        """Return the last completed append ID, or 0. Any rows added later have a higher ID."""
        return _max_marker_number(self._finished_appends)

    def record_merged(self, append_id: int, month: date | None = None) -> None:
        """Record `append_id` as the gameweek table's high-water mark, overall or for a load month."""
        (self._merged / f"{append_id}_{month or ''}").touch()

    def unmerged(self, log: DataFrame) -> DataFrame:
        """Return rows not yet processed by a rebuild or merge. File statistics prune old appends."""
        high_water_marks: dict[str, int] = {}
        for marker in self._merged.children():
            append_id, month = marker.name.split("_")
            high_water_marks[month] = max(
                int(append_id), high_water_marks.get(month, 0)
            )
        if (global_high_water_mark := high_water_marks.pop("", -1)) >= 0:
            log = log.filter(F.col("append_id") > global_high_water_mark)
        for month, append_id in high_water_marks.items():
            if append_id > global_high_water_mark:
                is_other_month = load_month() != date.fromisoformat(month)
                log = log.filter(is_other_month | (F.col("append_id") > append_id))
        return log


def _max_marker_number(marker_dir: SharedPath) -> int:
    return max((int(marker.name) for marker in marker_dir.children()), default=0)

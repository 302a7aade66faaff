"""Incrementally refresh the gameweek table from polls after each league's high-water mark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.times import EPOCH, utc_day
from ladderlog.operators.calendar import Calendar
from ladderlog.operators.gameweeks import (
    build_gameweek_table,
    get_high_water_marks,
    deduplicate_team_gameweeks,
    rows_after_mark,
    assign_team_gameweeks,
    with_high_water_mark,
)
from ladderlog.operators.log import PartitionScope, filter_by_days
from ladderlog.schemas import LEAGUE_KEY, LEAGUE_GAMEWEEK_KEY, STANDING_COLUMNS
from ladderlog.sources.store import Store
from ladderlog.workspace import materialize


def refresh_from_high_water_marks(store: Store, log: DataFrame) -> DataFrame:
    """Upsert the log rows after each league's high-water mark into the affected gameweeks.

    Late-arriving rows, at or before the mark, are skipped; `merge_loaded_rows` includes them.
    Returns the high-water marks from before the refresh.
    """
    table = store.gameweeks
    calendar = store.calendar()
    table.recover()
    high_water_marks = materialize(get_high_water_marks(table.read()))

    scope = _find_refresh_scope(high_water_marks, log, calendar)
    new_rows = materialize(
        rows_after_mark(
            filter_by_days(log, scope.days).select(*STANDING_COLUMNS), high_water_marks
        )
    )
    updates = build_gameweek_table(new_rows, calendar)
    table.rewrite(
        deduplicate_team_gameweeks(table.read(scope.gameweeks).unionByName(updates)),
        scope.gameweeks,
    )
    return high_water_marks


def with_refreshed_flag(standings: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Add a `refreshed` flag that is true for gameweek rows after their league's high-water mark."""
    refreshed = (F.col("updated_at") > F.col("mark")).alias("refreshed")
    return with_high_water_mark(standings, high_water_marks).select(
        *standings.columns, refreshed
    )


def _find_refresh_scope(
    high_water_marks: DataFrame, log: DataFrame, calendar: Calendar
) -> PartitionScope:
    """Find partitions with new polls from ids and timestamps, so old ones are never read in full."""
    league_days = (
        assign_team_gameweeks(log, calendar)
        .groupBy(*LEAGUE_GAMEWEEK_KEY, utc_day("updated_at").alias("day"))
        .agg(F.max("updated_at").alias("updated_at"))
    )
    is_new = F.col("updated_at") > F.coalesce("mark", F.lit(EPOCH))
    return PartitionScope.of(
        league_days.join(high_water_marks, LEAGUE_KEY, "left").filter(is_new)
    )

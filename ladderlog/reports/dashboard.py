"""Per-league reports: data freshness, progress leaderboard, latest standings and full history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.labels import (
    BEST,
    GREEN,
    RED,
    progress_points,
    progress_symbol,
)
from ladderlog.operators.gameweeks import filter_gameweek, filter_latest_gameweek
from ladderlog.operators.ordering import SortOrder, with_row_numbers
from ladderlog.schemas import (
    FLAG_COLUMNS,
    LEAGUE_KEY,
    NAME_COLUMNS,
    METRIC_COLUMNS,
    TEAM_KEY,
)
from ladderlog.workspace import materialize

PROGRESS_COLUMNS = ["total_green", "total_red", "progress_points", "best_points"]


def last_update(log: DataFrame) -> DataFrame:
    """Return the latest poll timestamp for each league."""
    return log.groupBy(*LEAGUE_KEY).agg(F.max("updated_at").alias("last_update"))


def flag_counts() -> dict[str, Column]:
    """Return aggregates that count a team's rank gains, rank drops and gameweeks as top scorer."""
    return {
        "total_green": F.count_if(F.col("progress") == GREEN),
        "total_red": F.count_if(F.col("progress") == RED),
        "best_points": F.count_if(F.col("best_gw") == BEST),
    }


def with_progress_points(counts_df: DataFrame) -> DataFrame:
    """Add `progress_points`, computed from `total_green` and `total_red`."""
    return counts_df.withColumn(
        "progress_points", progress_points("total_green", "total_red")
    )


def leaderboard_order() -> SortOrder:
    """Return the best-first sort order. `total_red` is implied by points and `total_green`."""
    return [
        F.desc("progress_points"),
        F.desc("total_green"),
        F.desc("best_points"),
        "league_entry",
    ]


def aggregate_progress_totals(
    gameweeks_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each team's flag counts and progress points for the season, plus `extra_aggs`."""
    count_aggs = (expr.alias(name) for name, expr in flag_counts().items())
    return with_progress_points(
        gameweeks_df.groupBy(*TEAM_KEY).agg(*count_aggs, *extra_aggs)
    )


def latest_names() -> list[Column]:
    """Return aggregates for a team's latest non-null names, so a renamed team yields one row."""
    return [
        F.max_by(name, F.when(F.isnotnull(name), F.col("updated_at"))).alias(name)
        for name in NAME_COLUMNS
    ]


def team_summary(gameweeks_df: DataFrame) -> DataFrame:
    """Return each league's leaderboard, ranked by progress points."""
    totals_df = materialize(aggregate_progress_totals(gameweeks_df, *latest_names()))
    ranked_df = with_row_numbers(totals_df, LEAGUE_KEY, position=leaderboard_order())
    return ranked_df.select(*TEAM_KEY, "position", *NAME_COLUMNS, *PROGRESS_COLUMNS)


def _league_table_order() -> SortOrder:
    return [F.asc_nulls_last("rank_sort"), "league_entry"]


def _format_league_tables(standings_df: DataFrame) -> DataFrame:
    """Add display positions and format progress as a symbol. Expects one gameweek per league."""
    ranked_df = with_row_numbers(
        materialize(standings_df), LEAGUE_KEY, position=_league_table_order()
    )
    display_df = ranked_df.withColumn("progress", progress_symbol("progress"))
    return display_df.select(
        *LEAGUE_KEY,
        "position",
        "gameweek",
        *METRIC_COLUMNS,
        *NAME_COLUMNS,
        *FLAG_COLUMNS
    )


def latest_standings(gameweeks_df: DataFrame) -> DataFrame:
    """Return each league's standings for its own latest gameweek."""
    return _format_league_tables(filter_latest_gameweek(gameweeks_df))


def get_gameweek_standings(gameweeks_df: DataFrame, label: str) -> DataFrame:
    """Return each league's standings for the given gameweek label, such as `GW7`."""
    return _format_league_tables(filter_gameweek(gameweeks_df, label))


def standings_history(gameweeks_df: DataFrame) -> DataFrame:
    """Return all rows, numbered per league oldest first and, for display, newest first.

    `gameweeks_df` is read more than once.
    """
    numbered_df = with_row_numbers(
        gameweeks_df,
        LEAGUE_KEY,
        position=["updated_at", *_league_table_order()],
        display_position=[
            F.desc("updated_at"),
            F.asc_nulls_last("rank"),
            *_league_table_order(),
        ],
    )
    return numbered_df.select(
        *LEAGUE_KEY,
        "position",
        "display_position",
        *METRIC_COLUMNS,
        *NAME_COLUMNS,
        "updated_at",
        *FLAG_COLUMNS,
        "gameweek"
    )

"""Per-team season analytics: form, streaks, summary statistics and chart series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.labels import BLANK
from ladderlog.operators.calendar import Calendar
from ladderlog.operators.gameweeks import (
    filter_scored,
    collect_season_series,
    team_season_window,
    repartition_and_group_by_team,
    with_latest_gameweek,
)
from ladderlog.operators.ordering import streak_key, with_rank_counts
from ladderlog.schemas import LEAGUE_GAMEWEEK_KEY, TEAM_KEY, TEAM_GAMEWEEK_KEY
from ladderlog.workspace import materialize


def team_form(table: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute each team's rolling mean score and rank it within the league.

    The window spans the last `window_size` gameweeks. Missing ones are skipped, not counted as zero.
    """
    rolling_window = team_season_window().rangeBetween(1 - window_size, 0)
    rolling_totals = filter_scored(table).select(
        *TEAM_GAMEWEEK_KEY,
        F.count("*").over(rolling_window).alias("form_gameweeks"),
        F.sum("event_total").over(rolling_window).alias("form_points"),
    )
    form = materialize(
        rolling_totals.withColumn(
            "form_mean", F.col("form_points") / F.col("form_gameweeks")
        )
    )
    ranked = with_rank_counts(form, LEAGUE_GAMEWEEK_KEY, "form_mean")
    return ranked.select(*form.columns, (F.col("higher") + 1).alias("form_rank"))


def progress_streaks(table: DataFrame, min_length: int = 2) -> DataFrame:
    """Find streaks of consecutive gameweeks in which a team's rank moved in the same direction."""
    rank_changes = table.filter(F.col("progress") != BLANK)
    streaks = (
        rank_changes.withColumn(
            "streak", streak_key([*TEAM_KEY, "progress"], "gameweek_no")
        )
        .groupBy(*TEAM_KEY, "progress", "streak")
        .agg(
            F.min("gameweek_no").alias("first_gameweek_no"),
            F.max("gameweek_no").alias("last_gameweek_no"),
            F.count("*").alias("gameweeks"),
            F.min_by("last_rank", "gameweek_no").alias("rank_before"),
            F.max_by("rank", "gameweek_no").alias("rank_after"),
        )
        .filter(F.col("gameweeks") >= min_length)
    )
    return with_latest_gameweek(streaks, table).select(
        *TEAM_KEY,
        "first_gameweek_no",
        "last_gameweek_no",
        "progress",
        "gameweeks",
        (F.col("rank_before") - F.col("rank_after")).alias("places_gained"),
        (F.col("last_gameweek_no") == F.col("latest_gameweek_no")).alias("ongoing"),
    )


def team_season_stats(table: DataFrame) -> DataFrame:
    """Compute each team's score statistics and its best and worst gameweeks."""
    points = F.col("event_total")
    gameweek = F.col("gameweek_no")
    return repartition_and_group_by_team(filter_scored(table)).agg(
        F.count("*").alias("gameweeks"),
        F.avg(points).alias("mean_points"),
        F.median(points).alias("median_points"),
        F.stddev_samp(points).alias("stddev_points"),
        F.max(points).alias("high_points"),
        F.max_by(gameweek, F.struct(points, -gameweek)).alias("high_gameweek_no"),
        F.min(points).alias("low_points"),
        F.min_by(gameweek, F.struct(points, gameweek)).alias("low_gameweek_no"),
    )


def rank_chart(table: DataFrame, calendar: Calendar) -> DataFrame:
    """Collect each team's ranks and scores into parallel arrays, including future gameweeks."""
    return collect_season_series(table, calendar, ranks="rank", points="event_total")


def fill_gameweek_gaps(table: DataFrame, calendar: Calendar) -> DataFrame:
    """Forward-fill each team's standing over unpolled gameweeks, up to its league's latest."""
    fill_ranges = with_latest_gameweek(table, table).select(
        *TEAM_KEY,
        F.col("gameweek_no").alias("source_gameweek_no"),
        "event_total",
        "total",
        "rank",
        calendar.index_of("gameweek_no").alias("start"),
        F.coalesce(
            calendar.index_of(F.lead("gameweek_no").over(team_season_window())),
            calendar.index_of("latest_gameweek_no") + 1,
        ).alias("end"),
    )
    covered_gameweeks = F.slice(
        calendar.number_array(), F.col("start"), F.col("end") - F.col("start")
    )
    is_filled = F.col("gameweek_no") != F.col("source_gameweek_no")
    return fill_ranges.withColumn("gameweek_no", F.explode(covered_gameweeks)).select(
        *TEAM_GAMEWEEK_KEY,
        "source_gameweek_no",
        is_filled.alias("carried"),
        F.when(~is_filled, F.col("event_total")).alias("event_total"),
        "total",
        "rank",
    )


def season_comparison(table: DataFrame, previous_season: DataFrame) -> DataFrame:
    """Compare each team's current and previous seasons, including teams present in only one."""

    def build_summary_aggs(prefix: str) -> list[Column]:
        return [
            F.count("*").alias(f"{prefix}gameweeks"),
            F.avg("event_total").alias(f"{prefix}mean_points"),
            F.max_by("rank", "gameweek_no").alias(f"{prefix}final_rank"),
        ]

    current_stats = table.groupBy(*TEAM_KEY).agg(*build_summary_aggs(""))
    previous_stats = previous_season.groupBy(*TEAM_KEY).agg(
        *build_summary_aggs("previous_")
    )
    joined = current_stats.join(previous_stats, TEAM_KEY, "full")
    status = (
        F.when(F.isnull("previous_gameweeks"), "new")
        .when(F.isnull("gameweeks"), "gone")
        .otherwise("both")
    )
    comparison = joined.select(
        *TEAM_KEY, status.alias("status"), *joined.drop(*TEAM_KEY).columns
    )
    return comparison.fillna(0, ["gameweeks", "previous_gameweeks"])

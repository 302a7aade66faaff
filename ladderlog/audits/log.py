"""Data quality audits for the snapshot log: duplicates, nulls, late rows and inconsistencies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlog.functions.times import seconds_between
from ladderlog.operators.calendar import Calendar
from ladderlog.operators.columns import filter_not_null
from ladderlog.operators.ordering import (
    PrecedingAggregator,
    first_per_group,
    apply_ordered_by_group,
    with_preceding_aggregates,
)
from ladderlog.operators.skew import (
    apply_by_group_size,
    max_aggregate,
    apply_with_single_shuffle,
    salted_join,
)
from ladderlog.operators.ties import standing_order
from ladderlog.schemas import (
    LEAGUE_KEY,
    SNAPSHOT_KEY,
    STANDING_COLUMNS,
    TEAM_KEY,
    TEAM_POLL_KEY,
)
from ladderlog.workspace import materialize


def log_quality(log: DataFrame, calendar: Calendar) -> DataFrame:
    """Count duplicate, conflicting, incomplete and preseason rows per league.

    A duplicate matches another row on every column, ignoring `loaded_at`. A conflict is a team
    and poll time with more than one distinct row.
    """
    quality_checks = {
        "no_team_rows": F.isnull("league_entry"),
        "unnamed_rows": F.isnull("entry_name") & F.isnull("player_name"),
        "no_score_rows": F.isnull("event_total") | F.isnull("total"),
        "preseason_rows": F.col("updated_at") < calendar.start,
    }

    def aggregate_by_poll(df: DataFrame) -> DataFrame:
        versions = df.groupBy(*STANDING_COLUMNS).agg(F.count("*").alias("rows"))
        return versions.groupBy(*TEAM_POLL_KEY).agg(
            F.count("*").alias("versions"),
            F.sum("rows").alias("rows"),
            *(
                _count_rows_where(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
        )

    poll_counts = apply_with_single_shuffle(log, SNAPSHOT_KEY, aggregate_by_poll)
    return poll_counts.groupBy(*LEAGUE_KEY).agg(
        F.sum("rows").alias("log_rows"),
        F.sum(F.col("rows") - F.col("versions")).alias("repeated_rows"),
        F.count_if(F.isnotnull("league_entry") & (F.col("versions") > 1)).alias(
            "conflicts"
        ),
        *(F.sum(name).alias(name) for name in quality_checks),
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))


def late_row_report(log: DataFrame) -> DataFrame:
    """Report each league's load delay and the late rows a high-water mark refresh could skip.

    A row counts toward `behind_rows` if its league had already loaded a poll at least as recent.
    """
    load_counts = materialize(
        log.groupBy(*SNAPSHOT_KEY, "loaded_at").agg(F.count("*").alias("rows"))
    )
    # Sort older polls first within a load, so polls loaded together never mark each other as late.
    with_high_water_mark = with_preceding_aggregates(
        load_counts,
        LEAGUE_KEY,
        ["loaded_at", "updated_at"],
        mark=max_aggregate("updated_at"),
    )
    is_late = F.col("mark") >= F.col("updated_at")
    return with_high_water_mark.groupBy(*LEAGUE_KEY).agg(
        F.sum("rows").alias("log_rows"),
        _count_rows_where(is_late).alias("behind_rows"),
        F.min(F.when(is_late, F.col("updated_at"))).alias("oldest_behind"),
        F.max(seconds_between("updated_at", "loaded_at")).alias("max_delay_seconds"),
    )


def rank_audit(log: DataFrame) -> DataFrame:
    """Return teams ranked below a team with fewer points in the same snapshot."""
    ranked = filter_not_null(log.select(*SNAPSHOT_KEY, "league_entry", "total", "rank"))
    sort_order = standing_order(ranked)

    def check_small_snapshots(df: DataFrame) -> DataFrame:
        teams = first_per_group(df, TEAM_POLL_KEY, sort_order)
        return teams.withColumns(_build_rank_check_columns(F.lit(1)))

    def check_large_snapshots(df: DataFrame) -> DataFrame:
        teams = materialize(first_per_group(df, TEAM_POLL_KEY, sort_order))
        totals = teams.groupBy(*SNAPSHOT_KEY, "total").agg(
            F.count("*").alias("teams"), F.min("rank").alias("rank")
        )
        rank_checks = totals.withColumns(
            _build_rank_check_columns(F.col("teams"))
        ).drop("teams", "rank")
        return salted_join(teams, rank_checks, [*SNAPSHOT_KEY, "total"])

    checked = apply_by_group_size(
        ranked, SNAPSHOT_KEY, small=check_small_snapshots, large=check_large_snapshots
    )
    misranked = checked.filter(F.col("best_rank_below") < F.col("rank"))
    return misranked.select(*ranked.columns, "best_rank_below", "computed_rank")


def _build_rank_check_columns(team_count: Column) -> dict[str, Column]:
    preceding_window = Window.partitionBy(*SNAPSHOT_KEY).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return {
        "best_rank_below": F.min("rank").over(preceding_window.orderBy("total")),
        "computed_rank": F.zeroifnull(
            F.sum(team_count).over(preceding_window.orderBy(F.desc("total")))
        )
        + 1,
    }


def score_corrections(log: DataFrame, calendar: Calendar) -> DataFrame:
    """Return polls where a team's points fell since its previous poll in the same gameweek."""
    in_season = calendar.assign(filter_not_null(log, *TEAM_KEY, "event_total"))

    def find_corrections(
        df: DataFrame, with_preceding: PrecedingAggregator
    ) -> DataFrame:
        max_points = F.max("event_total").alias("event_total")
        polls = df.groupBy(*TEAM_POLL_KEY, "gameweek_no").agg(max_points)
        latest_poll = max_aggregate(
            F.struct("updated_at", "gameweek_no", "event_total")
        )
        polls_with_previous = with_preceding(
            polls, ["updated_at"], previous=latest_poll
        )
        points_lost = F.col("previous.event_total") - F.col("event_total")
        same_gameweek = F.col("previous.gameweek_no") == F.col("gameweek_no")
        return polls_with_previous.filter(same_gameweek & (points_lost > 0)).select(
            *TEAM_POLL_KEY,
            "gameweek_no",
            F.col("previous.updated_at").alias("previous_at"),
            "event_total",
            points_lost.alias("points_lost"),
        )

    return apply_ordered_by_group(in_season, TEAM_KEY, find_corrections)

"""Completeness, consistency and outlier checks for the gameweek table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlog.operators.calendar import Calendar
from ladderlog.operators.gameweeks import (
    previous_gameweek_value,
    deduplicate_team_gameweeks,
    assign_team_gameweeks,
)
from ladderlog.operators.scores import with_score_spread
from ladderlog.operators.snapshots import records_to_standings
from ladderlog.schemas import (
    LEAGUE_KEY,
    LEAGUE_GAMEWEEK_KEY,
    TEAM_GAMEWEEK_KEY,
    TEAM_POLL_KEY,
)
from ladderlog.workspace import materialize


def missing_gameweeks(
    table: DataFrame, log: DataFrame, calendar: Calendar
) -> DataFrame:
    """Find gameweek gaps in `table` for each league in `log`, up to the table's latest gameweek."""
    keys = table.select(*LEAGUE_GAMEWEEK_KEY)
    recorded_gameweeks = keys.unionByName(
        log.select(*LEAGUE_KEY), allowMissingColumns=True
    ).distinct()
    # The collected list is bounded: at most one index per calendar gameweek for each league.
    gameweek_indices = F.sort_array(
        F.collect_list(calendar.index_of("gameweek_no"))
    ).alias("places")
    leagues = materialize(recorded_gameweeks.groupBy(*LEAGUE_KEY).agg(gameweek_indices))
    max_index = leagues.select(F.max(F.array_max("places"))).scalar()

    def build_gap(previous_index: Column, next_index: Column) -> Column:
        return F.struct(
            (previous_index + 1).alias("first"), (next_index - 1).alias("last")
        )

    gaps = F.zip_with(
        F.array_prepend("places", 0),
        F.array_append("places", F.col("expected") + 1),
        build_gap,
    )
    first, last = F.col("first"), F.col("last")
    gap_kind = (
        F.when((first == 1) & (last == F.col("expected")), "never")
        .when(first == 1, "leading")
        .when(last == F.col("expected"), "trailing")
        .otherwise("inner")
    )
    return (
        leagues.withColumn("expected", max_index)
        .select(*LEAGUE_KEY, "expected", F.inline(gaps))
        .filter(first <= last)
        .select(
            *LEAGUE_KEY,
            F.element_at(calendar.number_array(), first).alias("first_gameweek_no"),
            F.element_at(calendar.number_array(), last).alias("last_gameweek_no"),
            (last - first + 1).cast("long").alias("gameweeks"),
            gap_kind.alias("kind"),
        )
    )


def unfinished_gameweeks(table: DataFrame, calendar: Calendar) -> DataFrame:
    """Find league gameweeks with teams that were last polled while matches were in progress.

    Their scores, ranks and flags are provisional, but the reports treat them as final.
    """
    is_provisional = F.col("updated_at") < calendar.final_from("gameweek_no")
    gameweek_stats = table.groupBy(*LEAGUE_GAMEWEEK_KEY).agg(
        F.count("*").alias("teams"),
        F.count_if(is_provisional).alias("unfinished_teams"),
        F.max("updated_at").alias("last_poll"),
    )
    return gameweek_stats.filter(F.col("unfinished_teams") > 0)


def carry_over_audit(table: DataFrame) -> DataFrame:
    """Find rows whose `total` or `last_rank` is inconsistent with the previous gameweek.

    This usually means the previous gameweek was last polled before its scores were final.
    """
    points_gap = (
        F.col("total") - F.col("event_total") - previous_gameweek_value("total")
    )
    rank_gap = F.col("last_rank") - previous_gameweek_value("rank")
    gaps = table.select(
        *TEAM_GAMEWEEK_KEY, points_gap.alias("points_gap"), rank_gap.alias("rank_gap")
    )
    return gaps.filter((F.col("points_gap") != 0) | (F.col("rank_gap") != 0))


def backfill_reconciliation(
    records: DataFrame, table: DataFrame, calendar: Calendar
) -> DataFrame:
    """Reconcile manually entered points against logged points by team and gameweek."""
    points = F.struct("total", "event_total")
    manual_standings = records_to_standings(records).select(
        *TEAM_POLL_KEY, "total", "event_total"
    )
    manual_points = deduplicate_team_gameweeks(
        assign_team_gameweeks(manual_standings, calendar)
    ).select(*TEAM_GAMEWEEK_KEY, points.alias("typed"))
    logged_points = table.select(*TEAM_GAMEWEEK_KEY, points.alias("logged"))
    status = (
        F.when(F.isnull("logged"), "not_logged")
        .when(F.col("typed").eqNullSafe(F.col("logged")), "equal")
        .otherwise("different")
    )
    return manual_points.join(logged_points, TEAM_GAMEWEEK_KEY, "left").select(
        *TEAM_GAMEWEEK_KEY,
        F.col("typed.total").alias("typed_total"),
        F.col("typed.event_total").alias("typed_event_total"),
        F.col("logged.total").alias("logged_total"),
        F.col("logged.event_total").alias("logged_event_total"),
        status.alias("status"),
    )


def score_outliers(table: DataFrame, mad_threshold: float = 6) -> DataFrame:
    """Find scores more than `mad_threshold` median absolute deviations from the gameweek median."""
    abs_deviation = F.abs(F.col("event_total") - F.col("median_points"))
    mad = F.col("mad")
    outliers = with_score_spread(table).filter(
        (mad > 0) & (abs_deviation > mad_threshold * mad)
    )
    return outliers.select(*TEAM_GAMEWEEK_KEY, "event_total", "median_points", "mad")

"""Aggregations and partition-pruning filters for the snapshot log."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.times import utc_day
from ladderlog.operators.calendar import TimeRange
from ladderlog.operators.columns import filter_not_null
from ladderlog.operators.ordering import (
    PrecedingAggregator,
    first_per_group,
    apply_ordered_by_group,
)
from ladderlog.operators.skew import max_aggregate, apply_with_single_shuffle
from ladderlog.operators.ties import standing_order
from ladderlog.schemas import (
    LEAGUE_KEY,
    METRIC_COLUMNS,
    SNAPSHOT_KEY,
    TEAM_KEY,
    TEAM_POLL_KEY,
)

# Leagues first polled after this timestamp have no data for the start of the season.
DEFAULT_CUTOFF = datetime(2025, 8, 31, tzinfo=UTC)


@dataclass(frozen=True)
class PartitionScope:
    """The days and gameweeks covered by a set of polls. Incremental jobs only need to read these."""

    days: list[date]
    gameweeks: list[int]

    @classmethod
    def of(cls, polls: DataFrame) -> Self:
        pairs = polls.select(utc_day("updated_at"), "gameweek_no").distinct().collect()
        return cls(
            sorted({day for day, _ in pairs}),
            sorted({gameweek for _, gameweek in pairs}),
        )


def _poll_day(log: DataFrame) -> Column:
    """Return the UTC date of `updated_at`, using the partition column if present to allow pruning."""
    return (
        F.col("snapshot_date")
        if "snapshot_date" in log.columns
        else utc_day("updated_at")
    )


def filter_by_days(log: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return the rows polled on the given UTC days."""
    return log.filter(_poll_day(log).isin(sorted(days)))


def filter_by_time_ranges(
    log: DataFrame, time_ranges: Iterable[TimeRange]
) -> DataFrame:
    """Return the rows polled within any of the half-open time ranges."""
    day = _poll_day(log)
    updated_at = F.col("updated_at")

    def in_range(start: datetime, end: datetime | None) -> Column:
        at_or_after_start = (day >= utc_day(F.lit(start))) & (updated_at >= start)
        return (
            at_or_after_start
            if end is None
            else at_or_after_start & (day <= utc_day(F.lit(end))) & (updated_at < end)
        )

    def in_any_range(ranges: list[TimeRange]) -> Column:
        """Combine the range predicates in a balanced OR tree to limit expression depth."""
        if len(ranges) <= 1:
            return in_range(*ranges[0]) if ranges else F.lit(False)
        return in_any_range(ranges[::2]) | in_any_range(ranges[1::2])

    return log.filter(in_any_range(list(time_ranges)))


def find_leagues_with_history(
    log: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the leagues with a row at or before the cutoff. Later date partitions are pruned."""
    at_or_before_cutoff = (_poll_day(log) <= utc_day(F.lit(cutoff))) & (
        F.col("updated_at") <= cutoff
    )
    return log.filter(at_or_before_cutoff).select(*LEAGUE_KEY).distinct()


def initial_data_status(
    log: DataFrame, leagues: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Report whether each league in `log` or `leagues` has data at or before the cutoff."""
    polls = log.select(*SNAPSHOT_KEY).unionByName(
        leagues.select(*LEAGUE_KEY), allowMissingColumns=True
    )
    first_update = F.min("updated_at")
    return polls.groupBy(*LEAGUE_KEY).agg(
        F.coalesce(first_update <= cutoff, F.lit(False)).alias("has_initial_data"),
        first_update.alias("first_update"),
    )


def top_scorers(log: DataFrame) -> DataFrame:
    """Return each snapshot's top score, the number of teams with that score, and their lowest ID."""

    def summarize(df: DataFrame) -> DataFrame:
        team_scores_df = df.groupBy(*SNAPSHOT_KEY, "league_entry").agg(
            F.max("event_total").alias("score")
        )
        score_counts_df = team_scores_df.groupBy(*SNAPSHOT_KEY, "score").agg(
            F.count("league_entry").alias("teams"),
            F.min("league_entry").alias("first_entry"),
        )
        return score_counts_df.groupBy(*SNAPSHOT_KEY).agg(
            F.max("score").alias("max_event_total"),
            F.sum("teams").alias("teams"),
            F.zeroifnull(F.max_by("teams", "score")).alias("best_teams"),
            F.max_by("first_entry", "score").alias("first_best_entry"),
        )

    return apply_with_single_shuffle(log, SNAPSHOT_KEY, summarize)


def compact(log: DataFrame) -> DataFrame:
    """Return one row per run of consecutive polls in which a team's metrics are unchanged."""

    def collapse_runs(df: DataFrame, with_preceding: PrecedingAggregator) -> DataFrame:
        metrics = F.struct(*METRIC_COLUMNS)
        polls = with_preceding(
            first_per_group(df, TEAM_POLL_KEY, standing_order(df)),
            ["updated_at"],
            previous=max_aggregate(F.struct("updated_at", metrics.alias("numbers"))),
        )
        run_start = F.when(
            ~metrics.eqNullSafe(F.col("previous.numbers")), F.col("updated_at")
        )
        return (
            with_preceding(polls, ["updated_at"], last_start=max_aggregate(run_start))
            .groupBy(
                *TEAM_KEY,
                F.coalesce(run_start, "last_start").alias("first_seen"),
                *METRIC_COLUMNS
            )
            .agg(F.max("updated_at").alias("last_seen"), F.count("*").alias("polls"))
            .select(*TEAM_KEY, "first_seen", "last_seen", "polls", *METRIC_COLUMNS)
        )

    return apply_ordered_by_group(
        filter_not_null(log, *TEAM_KEY).select(*TEAM_POLL_KEY, *METRIC_COLUMNS),
        TEAM_KEY,
        collapse_runs,
    )

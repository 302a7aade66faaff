"""Elo-style ratings from each team's scores against the rest of its league."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlog.operators.calendar import Calendar
from ladderlog.operators.gameweeks import filter_scored, collect_season_series
from ladderlog.operators.ordering import with_rank_counts
from ladderlog.operators.skew import (
    MAX_LISTED_GROUPS,
    Transform,
    apply_by_group_size,
    sum_aggregate,
    with_group_aggregates,
)
from ladderlog.schemas import (
    LEAGUE_KEY,
    LEAGUE_GAMEWEEK_KEY,
    TEAM_KEY,
    TEAM_GAMEWEEK_KEY,
)
from ladderlog.workspace import materialize

START_RATING = 1500.0
# The maximum rating change per gameweek, and the rating difference that gives ten-to-one odds.
K_FACTOR = 32
ODDS_SCALE = 400


def team_ratings(table: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute each team's final and peak rating.

    Each gameweek's update is proportional to the share of opponents the team outscored, minus the
    share expected from its rating against their mean rating. Updates must be applied in order, but
    teams depend on each other only through one sum per league. Normal-sized leagues therefore run
    in a single stage, while a very large one needs one distributed aggregation per gameweek.
    """
    scores = filter_scored(table).select(*TEAM_GAMEWEEK_KEY, "event_total")
    draws = F.col("equal") - 1
    opponent_count = F.nullifzero(F.col("lower") + draws + F.col("higher"))
    results = with_rank_counts(scores, LEAGUE_GAMEWEEK_KEY, "event_total").withColumns(
        {
            "opponents": opponent_count,
            "share": (F.col("lower") + draws / 2) / opponent_count,
        }
    )
    initial_rating = F.lit(START_RATING)
    teams = collect_season_series(
        results, calendar, shares="share", opponents="opponents"
    ).withColumns(
        {
            "rating": initial_rating,
            "peak_rating": initial_rating,
            "rated_gameweeks": F.lit(0),
        }
    )
    gameweeks = len(calendar.numbers)

    def rate_small_leagues(df: DataFrame) -> DataFrame:
        return _apply_season_updates(df, gameweeks, _sum_by_window)

    def rate_large_leagues(df: DataFrame) -> DataFrame:
        can_broadcast = df.select(*LEAGUE_KEY).distinct().count() <= MAX_LISTED_GROUPS
        return _apply_season_updates(
            df, gameweeks, _sum_by_broadcast if can_broadcast else _sum_by_salted_join
        )

    ratings = apply_by_group_size(
        materialize(teams),
        LEAGUE_KEY,
        small=rate_small_leagues,
        large=rate_large_leagues,
    )
    return ratings.select(*TEAM_KEY, "rating", "peak_rating", "rated_gameweeks")


def _apply_season_updates(
    teams: DataFrame, gameweeks: int, with_league_sum: Transform
) -> DataFrame:
    """Update ratings once per gameweek, consuming the first element of `shares` and `opponents`.

    `stake` is the team's rating if it has a result in that gameweek, and null otherwise.
    """
    rating = F.col("rating")
    actual_share = F.col("shares")[0]
    mean_opponent_rating = (F.col("league_stake") - rating) / F.col("opponents")[0]
    expected_share = 1 / (1 + F.pow(10.0, (mean_opponent_rating - rating) / ODDS_SCALE))
    new_rating = F.coalesce(rating + K_FACTOR * (actual_share - expected_share), rating)
    active_rating = F.when(actual_share.isNotNull(), rating)
    updated_columns = [
        new_rating.alias("rating"),
        F.greatest("peak_rating", new_rating).alias("peak_rating"),
        (F.col("rated_gameweeks") + actual_share.isNotNull().cast("long")).alias(
            "rated_gameweeks"
        ),
        *(F.slice(name, 2, gameweeks).alias(name) for name in ["shares", "opponents"]),
    ]
    for _ in range(gameweeks):
        teams = with_league_sum(teams.withColumn("stake", active_rating)).select(
            *TEAM_KEY, *updated_columns
        )
    return teams


def _sum_by_window(teams: DataFrame) -> DataFrame:
    return teams.withColumn(
        "league_stake", F.sum("stake").over(Window.partitionBy(*LEAGUE_KEY))
    )


def _sum_by_broadcast(teams: DataFrame) -> DataFrame:
    teams = materialize(teams)
    league_sums = teams.groupBy(*LEAGUE_KEY).agg(F.sum("stake").alias("league_stake"))
    return teams.join(F.broadcast(league_sums), LEAGUE_KEY)


def _sum_by_salted_join(teams: DataFrame) -> DataFrame:
    return with_group_aggregates(
        materialize(teams), LEAGUE_KEY, league_stake=sum_aggregate("stake")
    )

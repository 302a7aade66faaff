"""Per-league analytics: leaders, rank changes, head-to-head records and monthly winners."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlog.operators.calendar import Calendar
from ladderlog.operators.columns import filter_not_null
from ladderlog.operators.gameweeks import (
    filter_latest_gameweek,
    filter_scored,
    team_season_window,
)
from ladderlog.operators.ordering import (
    streak_key,
    top_per_group,
    with_row_numbers,
    with_preceding_aggregates,
    with_rank_counts,
)
from ladderlog.operators.skew import (
    max_aggregate,
    salted_join,
    sum_aggregate,
    with_group_aggregates,
)
from ladderlog.reports.dashboard import (
    PROGRESS_COLUMNS,
    flag_counts,
    leaderboard_order,
    with_progress_points,
)
from ladderlog.schemas import (
    LEAGUE_KEY,
    LEAGUE_GAMEWEEK_KEY,
    TEAM_KEY,
    TEAM_GAMEWEEK_KEY,
)
from ladderlog.workspace import materialize


def progress_race(table: DataFrame) -> DataFrame:
    """Return the cumulative progress leaderboard as of each gameweek."""
    running_counts = (
        count.over(team_season_window()).alias(name)
        for name, count in flag_counts().items()
    )
    progress = materialize(
        with_progress_points(table.select(*TEAM_GAMEWEEK_KEY, *running_counts))
    )
    ranked = with_row_numbers(
        progress, LEAGUE_GAMEWEEK_KEY, position=leaderboard_order()
    )
    return ranked.select(*TEAM_GAMEWEEK_KEY, *PROGRESS_COLUMNS, "position")


def _select_totals(table: DataFrame) -> DataFrame:
    return filter_not_null(table.select(*TEAM_GAMEWEEK_KEY, "total"))


def _compute_leader_margins(table: DataFrame) -> DataFrame:
    """Return the top `total` and its `lead_points` over the runner-up per league and gameweek."""
    top_two = top_per_group(
        _select_totals(table), LEAGUE_GAMEWEEK_KEY, [F.desc("total")], 2
    )
    margin = F.when(F.count("*") == 2, F.max("total") - F.min("total"))
    return top_two.groupBy(*LEAGUE_GAMEWEEK_KEY).agg(
        F.max("total").alias("total"), margin.alias("lead_points")
    )


def leader_spells(table: DataFrame) -> DataFrame:
    """Return each streak in which a team led its league on points, with its largest lead.

    A gameweek with no polls for the whole league does not end a streak.
    """
    gameweek_index = F.row_number().over(
        Window.partitionBy(*LEAGUE_KEY).orderBy("gameweek_no")
    )
    margins = _compute_leader_margins(table).withColumn("step", gameweek_index)
    leaders = salted_join(
        _select_totals(table), margins, [*LEAGUE_GAMEWEEK_KEY, "total"]
    )
    return (
        leaders.withColumn("spell", streak_key(TEAM_KEY, "step"))
        .groupBy(*TEAM_KEY, "spell")
        .agg(
            F.min("gameweek_no").alias("first_gameweek_no"),
            F.max("gameweek_no").alias("last_gameweek_no"),
            F.count("*").alias("gameweeks"),
            F.max("lead_points").alias("biggest_lead"),
        )
        .drop("spell")
    )


def league_competitiveness(table: DataFrame) -> DataFrame:
    """Compute each league's latest points spread and its rate of rank changes over the season."""
    rank_changed = F.col("rank") != F.col("last_rank")
    gameweek_stats = table.groupBy(*LEAGUE_GAMEWEEK_KEY).agg(
        F.count("total").alias("teams"),
        F.stddev_pop("total").alias("total_stddev"),
        F.count_if(rank_changed).alias("moves"),
        F.count(rank_changed).alias("chances"),
    )
    latest_cols = ["gameweek_no", "teams", "lead_points", "total_stddev"]
    return (
        gameweek_stats.join(_compute_leader_margins(table), LEAGUE_GAMEWEEK_KEY, "left")
        .groupBy(*LEAGUE_KEY)
        .agg(
            *(F.max_by(name, "gameweek_no").alias(name) for name in latest_cols),
            F.try_divide(F.sum("moves"), F.sum("chances")).alias("mobility"),
        )
    )


def gameweek_movers(table: DataFrame) -> DataFrame:
    """Count rank changes and find the biggest climber and faller per league and gameweek."""

    def build_top_mover_aggs(
        delta: Column, team_alias: str, places_alias: str
    ) -> list[Column]:
        sort_key = F.when(delta > 0, F.struct(-delta, "league_entry"))
        return [
            F.min_by("league_entry", sort_key).alias(team_alias),
            F.max(F.when(delta > 0, delta)).alias(places_alias),
        ]

    rank_gain = F.col("last_rank") - F.col("rank")
    return table.groupBy(*LEAGUE_GAMEWEEK_KEY).agg(
        F.count("*").alias("teams"),
        F.count_if(rank_gain > 0).alias("climbers"),
        F.count_if(rank_gain < 0).alias("fallers"),
        *build_top_mover_aggs(rank_gain, "top_climber", "places_up"),
        *build_top_mover_aggs(-rank_gain, "top_faller", "places_down"),
    )


def all_play_record(table: DataFrame) -> DataFrame:
    """Compute each team's record as if it played every other team in its league every gameweek.

    Results come from rank counts rather than a self-join, so the cost is linear in league size.
    """
    scores = filter_scored(table).select(*TEAM_GAMEWEEK_KEY, "event_total")
    records = (
        with_rank_counts(scores, LEAGUE_GAMEWEEK_KEY, "event_total")
        .groupBy(*TEAM_KEY)
        .agg(
            F.count("*").alias("gameweeks"),
            F.sum("lower").alias("wins"),
            F.sum(F.col("equal") - 1).alias("draws"),
            F.sum("higher").alias("losses"),
        )
    )
    wins = F.col("wins")
    draws = F.col("draws")
    losses = F.col("losses")
    return records.withColumn(
        "win_share", F.try_divide(wins + draws / 2, wins + draws + losses)
    )


def rival_head_to_head(table: DataFrame) -> DataFrame:
    """Return each team's points gap and head-to-head record against the team directly above it."""
    standings = materialize(_select_totals(filter_latest_gameweek(table)))
    sort_key = F.struct(F.bitwise_not("total"), "league_entry", "total")
    rivals = (
        with_preceding_aggregates(
            standings,
            LEAGUE_KEY,
            [F.desc("total"), "league_entry"],
            above=max_aggregate(sort_key),
        )
        .filter(F.isnotnull("above"))
        .select(
            *TEAM_KEY,
            F.col("above.league_entry").alias("rival_entry"),
            (F.col("above.total") - F.col("total")).alias("points_behind"),
        )
    )
    scores = filter_scored(table).select(*TEAM_GAMEWEEK_KEY, "event_total")
    rival_scores = scores.toDF("league_id", "rival_entry", "gameweek_no", "rival_score")
    margin = F.col("event_total") - F.col("rival_score")
    return (
        rivals.join(rival_scores, ["league_id", "rival_entry"], "left")
        .join(scores, TEAM_GAMEWEEK_KEY, "left")
        .groupBy(*rivals.columns)
        .agg(
            F.count_if(margin > 0).alias("wins"),
            F.count_if(margin == 0).alias("draws"),
            F.count_if(margin < 0).alias("losses"),
        )
    )


def monthly_winners(table: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each league's top-scoring teams per month, grouping gameweeks by deadline month."""
    league_month_key = [*LEAGUE_KEY, "month"]
    monthly_totals = (
        filter_scored(table)
        .groupBy(
            *LEAGUE_KEY, calendar.month_of("gameweek_no").alias("month"), "league_entry"
        )
        .agg(F.sum("event_total").alias("points"), F.count("*").alias("gameweeks"))
    )
    totals_with_max = with_group_aggregates(
        materialize(monthly_totals), league_month_key, most=max_aggregate("points")
    )
    winners = totals_with_max.filter(F.col("points") == F.col("most")).drop("most")
    return with_group_aggregates(
        materialize(winners), league_month_key, winners=sum_aggregate(F.lit(1))
    )

"""Rankings and aggregates across all leagues."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlog.operators.calendar import Calendar
from ladderlog.operators.columns import filter_not_null
from ladderlog.operators.gameweeks import previous_gameweek_value, filter_scored
from ladderlog.operators.ordering import with_rank_counts_by_histogram, top_per_group
from ladderlog.schemas import LEAGUE_KEY, NAME_COLUMNS, TEAM_KEY, TEAM_GAMEWEEK_KEY

_SUBTOTAL_LABEL = "all"


def overall_ranking(table: DataFrame) -> DataFrame:
    """Compute each team's exact overall rank and rank change per gameweek."""
    totals = filter_not_null(table.select(*TEAM_GAMEWEEK_KEY, "total"))
    ranked = with_rank_counts_by_histogram(totals, ["gameweek_no"], "total").select(
        *totals.columns,
        (F.col("higher") + 1).alias("overall_rank"),
        (F.col("higher") + F.col("equal") + F.col("lower")).alias("field_size"),
    )
    rank_gain = previous_gameweek_value("overall_rank") - F.col("overall_rank")
    return ranked.withColumn("places_gained", rank_gain)


def top_gameweek_scores(table: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` highest scores per gameweek, breaking ties by lowest id."""
    top_scores = top_per_group(
        filter_scored(table), ["gameweek_no"], [F.desc("event_total"), *TEAM_KEY], top_n
    )
    return top_scores.select(
        "gameweek_no", "position", *TEAM_KEY, *NAME_COLUMNS, "event_total"
    )


def points_rollup(table: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate scores by league size and month, with subtotals for each and a grand total.

    Pre-aggregating by team and then by league replaces distinct counts with plain counts.
    """
    sum_aggs = [F.sum("scores").alias("scores"), F.sum("points").alias("points")]
    month = F.date_format(calendar.month_of("gameweek_no"), "yyyy-MM")
    team_totals = (
        filter_scored(table)
        .withColumn("month", _explode_with_subtotal(month))
        .groupBy(*TEAM_KEY, "month")
        .agg(F.count("*").alias("scores"), F.sum("event_total").alias("points"))
    )
    league_totals = team_totals.groupBy(*LEAGUE_KEY, "month").agg(
        F.count("*").alias("teams"), *sum_aggs
    )
    size = F.max("teams").over(Window.partitionBy(*LEAGUE_KEY))
    size_band = (
        F.when(size <= 4, "1-4")
        .when(size <= 8, "5-8")
        .when(size <= 16, "9-16")
        .otherwise("17+")
    )
    return (
        league_totals.withColumn("size_band", size_band)
        .withColumn("size_band", _explode_with_subtotal(F.col("size_band")))
        .groupBy("size_band", "month")
        .agg(F.count("*").alias("leagues"), F.sum("teams").alias("teams"), *sum_aggs)
        .withColumn("mean_points", F.col("points") / F.col("scores"))
    )


def _explode_with_subtotal(value: Column) -> Column:
    return F.explode(F.array(value, F.lit(_SUBTOTAL_LABEL)))

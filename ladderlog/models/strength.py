"""Team scoring strength, adjusted for gameweek difficulty."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlog.operators.gameweeks import filter_scored, repartition_and_group_by_team
from ladderlog.schemas import TEAM_KEY
from ladderlog.workspace import materialize


def adjusted_team_strength(table: DataFrame, iterations: int = 10) -> DataFrame:
    """Decompose scores into team strength and gameweek effects by alternating least squares.

    This makes teams polled in different weeks comparable. The effects are one number per gameweek
    and are inlined as literals, so teams are not shuffled again after the initial grouping.
    """
    teams = materialize(
        repartition_and_group_by_team(filter_scored(table)).agg(
            F.count("*").alias("gameweeks"),
            F.avg("event_total").alias("mean_points"),
            F.collect_list(F.struct("gameweek_no", "event_total")).alias("scores"),
        )
    )
    # All effects start at zero, so the first iteration gives the unadjusted mean.
    strength = F.col("mean_points")
    for _ in range(iterations - 1):
        effects = (
            teams.withColumn("strength", strength)
            .select("strength", F.inline("scores"))
            .groupBy("gameweek_no")
            .agg(F.avg(F.col("event_total") - F.col("strength")))
        )
        strength = F.col("mean_points") - _mean_effect(dict(effects.collect()))
    return teams.select(
        *TEAM_KEY, "gameweeks", "mean_points", strength.alias("strength")
    )


def _mean_effect(effects: dict[int, float]) -> Column:
    effect_map = F.map_from_arrays(
        F.lit(list(effects)).cast("array<bigint>"),
        F.lit(list(effects.values())).cast("array<double>"),
    )
    total = F.aggregate(
        "scores.gameweek_no",
        F.lit(0.0),
        lambda acc, gameweek_no: acc + effect_map[gameweek_no],
    )
    return total / F.col("gameweeks")

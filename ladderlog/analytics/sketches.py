"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.names import normalize_name
from ladderlog.functions.times import utc_day
from ladderlog.operators.columns import filter_not_null
from ladderlog.operators.gameweeks import filter_scored
from ladderlog.schemas import TEAM_KEY

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_teams(log: DataFrame) -> DataFrame:
    """Estimate the number of distinct teams polled per day and in the week ending on that day."""
    daily_sketches = (
        filter_not_null(log, *TEAM_KEY)
        .groupBy(utc_day("updated_at").alias("polled_on"))
        .agg(F.hll_sketch_agg(F.xxhash64(*TEAM_KEY), _HLL_BITS).alias("teams"))
    )
    windowed_sketches = daily_sketches.withColumn(
        "day", F.explode(F.sequence("polled_on", F.date_add("polled_on", 6)))
    )
    daily_estimate = F.when(
        F.col("polled_on") == F.col("day"), F.hll_sketch_estimate("teams")
    )
    estimates = windowed_sketches.groupBy("day").agg(
        F.max(daily_estimate).alias("daily_teams"),
        F.hll_sketch_estimate(F.hll_union_agg("teams")).alias("weekly_teams"),
    )
    return estimates.filter(F.isnotnull("daily_teams"))


def approx_score_quantiles(table: DataFrame) -> DataFrame:
    """Compute approximate score quantiles per gameweek across all leagues."""
    estimates = F.percentile_approx(
        "event_total", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = (estimates[index].alias(name) for index, name in enumerate(_QUANTILES))
    return (
        filter_scored(table)
        .groupBy("gameweek_no")
        .agg(F.count("*").alias("scores"), *quantiles)
    )


def frequent_team_names(rosters: DataFrame, share: float = 0.002) -> DataFrame:
    """Return team names used by at least `share` of all roster rows, with their counts.

    A frequent-items sketch yields at most `2 / share` candidates with no false negatives. Only
    those are counted, so the long tail of rare names is never shuffled.
    """
    names = filter_not_null(rosters.select(normalize_name("entry_name").alias("name")))
    candidates = names.freqItems(["name"], share / 2).select(
        F.explode("name_freqItems").alias("candidate")
    )
    counts = (
        names.join(F.broadcast(candidates), F.col("name") == F.col("candidate"), "left")
        .groupBy(F.col("candidate").alias("name"))
        .agg(F.count("*").alias("uses"))
    )
    total_count = counts.select(F.sum("uses")).scalar()
    return counts.filter(F.isnotnull("name") & (F.col("uses") / total_count >= share))

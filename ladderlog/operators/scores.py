"""Score distribution statistics per gameweek, across all leagues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlog.operators.gameweeks import filter_scored


def compute_score_spread(standings: DataFrame) -> DataFrame:
    """Compute each gameweek's exact `median_points` and median absolute deviation (`mad`).

    Both are computed from a score histogram, so no task holds all of a gameweek's rows.
    """
    histogram = filter_scored(standings).groupBy("gameweek_no", "event_total").count()
    median = F.percentile("event_total", 0.5, F.col("count"))
    deviation = F.abs(F.col("event_total") - F.col("median_points"))
    return (
        histogram.withColumn(
            "median_points", median.over(Window.partitionBy("gameweek_no"))
        )
        .groupBy("gameweek_no", "median_points")
        .agg(F.percentile(deviation, 0.5, F.col("count")).alias("mad"))
    )


def with_score_spread(standings: DataFrame) -> DataFrame:
    """Add each gameweek's `median_points` and `mad`. Only one row per gameweek is broadcast."""
    return standings.join(
        F.broadcast(compute_score_spread(standings)), "gameweek_no", "left"
    )

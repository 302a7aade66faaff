"""Detect teams whose manager has stopped playing, using change-point detection on scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlog.operators.calendar import Calendar
from ladderlog.operators.gameweeks import filter_scored, team_season_window
from ladderlog.operators.ordering import first_per_group
from ladderlog.operators.scores import with_score_spread
from ladderlog.schemas import TEAM_KEY

# A level is a score divided by the gameweek median. The cap limits the effect of erroneous scores.
_MAX_LEVEL = 2.5
# A season is too short to estimate a team's variance reliably, so shrink it towards a prior with
# this typical standard deviation, weighted as this many gameweeks.
_PRIOR_SPREAD = 0.25
_PRIOR_GAMEWEEKS = 20
_MIN_GAMEWEEKS = 4


def detect_idle_teams(
    table: DataFrame,
    calendar: Calendar,
    min_decline: float = 0.2,
    min_t_stat: float = 3.0,
) -> DataFrame:
    """Return teams with a sustained drop in scores, and the gameweek in which it began.

    Each season is split at the change point that best separates a higher mean level from a lower
    one after it. A team is idle if the drop is at least `min_decline` of its earlier level, is at
    least `min_t_stat` standard errors, and persists in the team's last few gameweeks.
    """
    # Exclude in-progress gameweeks, whose partial scores would make every team look idle.
    is_final = F.col("updated_at") >= calendar.final_from("gameweek_no")
    level = F.least(F.col("event_total") / F.col("median_points"), F.lit(_MAX_LEVEL))
    scores = with_score_spread(filter_scored(table).filter(is_final)).filter(
        F.col("median_points") > 0
    )

    splits = _score_change_points(scores.withColumn("level", level))
    has_min_gameweeks = F.least("gameweeks_before", "gameweeks_since") >= _MIN_GAMEWEEKS
    best_splits = first_per_group(
        splits.filter(has_min_gameweeks), TEAM_KEY, [F.desc("evidence"), "gameweek_no"]
    )
    max_idle_level = (1 - min_decline) * F.col("level_before")
    is_idle = (F.col("evidence") >= min_t_stat) & (
        F.greatest("level_since", "level_now") <= max_idle_level
    )
    return best_splits.filter(is_idle).select(
        *TEAM_KEY,
        F.col("gameweek_no").alias("idle_since_gameweek_no"),
        "gameweeks_before",
        "gameweeks_since",
        "level_before",
        "level_since",
        "evidence",
    )


def _score_change_points(df: DataFrame) -> DataFrame:
    """Compute both segment means and the drop's t-statistic for a split just before each row."""
    level = F.col("level")
    season_window = Window.partitionBy(*TEAM_KEY)
    preceding_window = team_season_window().rowsBetween(Window.unboundedPreceding, -1)
    trailing_window = team_season_window().rowsBetween(1 - _MIN_GAMEWEEKS, 0)
    stats = df.withColumn("trailing", F.avg(level).over(trailing_window)).select(
        *TEAM_KEY,
        "gameweek_no",
        F.count(level).over(preceding_window).alias("gameweeks_before"),
        (
            F.count(level).over(season_window) - F.count(level).over(preceding_window)
        ).alias("gameweeks_since"),
        F.avg(level).over(preceding_window).alias("level_before"),
        (F.sum(level).over(season_window) - F.sum(level).over(preceding_window)).alias(
            "sum_since"
        ),
        F.sum(level**2).over(season_window).alias("squares"),
        F.max_by("trailing", "gameweek_no").over(season_window).alias("level_now"),
    )
    n_before = F.col("gameweeks_before")
    n_since = F.col("gameweeks_since")
    mean_before = F.col("level_before")
    mean_since = F.col("sum_since") / n_since
    residual_sum_squares = (
        F.col("squares") - n_before * mean_before**2 - n_since * mean_since**2
    )
    prior = _PRIOR_GAMEWEEKS * _PRIOR_SPREAD**2
    variance = (residual_sum_squares + prior) / (
        n_before + n_since - 2 + _PRIOR_GAMEWEEKS
    )
    t_stat = (mean_before - mean_since) * F.sqrt(
        n_before * n_since / (n_before + n_since) / variance
    )
    return stats.withColumns({"level_since": mean_since, "evidence": t_stat})

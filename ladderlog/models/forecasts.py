"""Forecast next-gameweek scores, rank improvements and league titles.

To avoid data leakage, features use only earlier gameweeks and models never score their own
training rows, so the returned outcomes measure out-of-sample accuracy.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlog.models.regression import fit_probability, fit_value, sigmoid
from ladderlog.operators.columns import filter_not_null
from ladderlog.operators.gameweeks import team_season_window
from ladderlog.operators.scores import compute_score_spread, with_score_spread
from ladderlog.operators.skew import (
    max_aggregate,
    salted_join,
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

# Clip scores at this many median absolute deviations, since a few are erroneous outliers.
_CLIP_DEVIATIONS = 5
# Shrink form towards zero with a prior equivalent to this many average gameweeks.
_PRIOR_GAMEWEEKS = 2
_RECENT_GAMEWEEKS = 6
# Points lead that raises the odds of staying ahead for one gameweek by a factor of e.
_ONE_GAMEWEEK_SWING = 9
# The equivalent lead over half a season.
_HALF_SEASON_SWING = 45


def _points_above_median() -> Column:
    """Return a row's clipped points above the gameweek median, or null if it has no score."""
    margin = F.col("event_total") - F.col("median_points")
    limit = _CLIP_DEVIATIONS * F.col("mad")
    return F.when(F.abs(margin) > limit, F.signum(margin) * limit).otherwise(margin)


def _build_form_features(through: int) -> dict[str, Column]:
    """Build season and recent form features: mean points above the median, shrunk towards zero.

    Both windows end at an offset of `through` gameweeks from the current row.
    """

    def smoothed_mean(start: int) -> Column:
        window = team_season_window().rangeBetween(start, through)
        margin_sum = F.sum(_points_above_median()).over(window)
        n_played = F.count(_points_above_median()).over(window)
        return F.zeroifnull(margin_sum) / (n_played + _PRIOR_GAMEWEEKS)

    return {
        "season_form": smoothed_mean(Window.unboundedPreceding),
        "recent_form": smoothed_mean(through + 1 - _RECENT_GAMEWEEKS),
    }


def predict_next_points(table: DataFrame, train_through: int = 28) -> DataFrame:
    """Forecast every score after gameweek `train_through` from the gameweeks before it.

    The forecast is the mean of earlier gameweeks' median scores plus a regression on team form.
    """
    examples = materialize(
        with_score_spread(table)
        .filter(F.isnotnull("event_total"))
        .withColumns(
            {"edge": _points_above_median(), **_build_form_features(through=-1)}
        )
    )
    is_training = F.col("gameweek_no") <= train_through
    features = [F.col("season_form"), F.col("recent_form")]
    predicted_margin = fit_value(examples.filter(is_training), features, "edge")

    # One row per gameweek, so the unpartitioned window and the broadcast both stay small.
    preceding_window = Window.orderBy("gameweek_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    baselines = compute_score_spread(
        examples.select("gameweek_no", "event_total")
    ).select(
        "gameweek_no",
        F.zeroifnull(F.avg("median_points").over(preceding_window)).alias("level"),
    )
    return (
        examples.filter(~is_training)
        .join(F.broadcast(baselines), "gameweek_no")
        .select(
            *TEAM_GAMEWEEK_KEY,
            "event_total",
            (F.col("level") + predicted_margin).alias("predicted_points"),
        )
    )


def predict_progress(table: DataFrame, train_through: int = 28) -> DataFrame:
    """Predict the probability that a team's rank improves in each gameweek after `train_through`.

    Uses the gaps to adjacent teams in the standings as of the team's previous observation.
    """
    history = _with_overtake_probabilities(
        with_score_spread(table).withColumns(_build_form_features(through=0))
    )
    lag_cols = ["gameweek_no", "season_form", "recent_form", "attack", "threat"]
    examples = materialize(
        history.withColumn(
            "before", F.lag(F.struct(*lag_cols)).over(team_season_window())
        )
        .withColumn("climbed", F.col("rank") < F.col("last_rank"))
        .filter(F.isnotnull("climbed"))
        .select(*TEAM_GAMEWEEK_KEY, "climbed", "last_rank", "before")
    )
    lagged = {name: F.zeroifnull(F.col("before")[name]) for name in lag_cols}
    is_consecutive = (
        F.col("before.gameweek_no").eqNullSafe(F.col("gameweek_no") - 1).cast("double")
    )
    log_rank = F.log(F.greatest("last_rank", F.lit(1)))
    features = [
        log_rank,
        F.exp(-log_rank),
        is_consecutive,
        is_consecutive * lagged["attack"],
        lagged["attack"],
        lagged["threat"],
        lagged["season_form"],
        lagged["recent_form"],
    ]
    is_training = F.col("gameweek_no") <= train_through
    can_climb = F.col("last_rank") > 1
    prob = fit_probability(
        examples.filter(is_training & can_climb), features, "climbed"
    )
    return examples.filter(~is_training).select(
        *TEAM_GAMEWEEK_KEY,
        "climbed",
        F.when(can_climb, prob).otherwise(0).alias("climb_probability"),
    )


def _with_overtake_probabilities(df: DataFrame) -> DataFrame:
    """Add approximate probabilities of swapping places with adjacent totals.

    `attack` is for overtaking the next higher total, `threat` for being overtaken by the next lower.
    """
    value_cols = ["rank", "last_rank", "total", "season_form", "recent_form"]
    df = materialize(df.select(*TEAM_GAMEWEEK_KEY, *value_cols))
    # Aggregate to one row per distinct total, so ties do not inflate the window partitions below.
    totals = (
        filter_not_null(df, "total")
        .groupBy(*LEAGUE_GAMEWEEK_KEY, "total")
        .agg((F.col("total") + F.avg("recent_form")).alias("heading"))
    )
    projected = F.col("heading")
    window = Window.partitionBy(*LEAGUE_GAMEWEEK_KEY).orderBy("total")
    overtake_probs = totals.select(
        *LEAGUE_GAMEWEEK_KEY,
        "total",
        sigmoid(
            (projected - F.lead(projected).over(window)) / _ONE_GAMEWEEK_SWING
        ).alias("attack"),
        sigmoid(
            (F.lag(projected).over(window) - projected) / _ONE_GAMEWEEK_SWING
        ).alias("threat"),
    )
    return salted_join(df, overtake_probs, [*LEAGUE_GAMEWEEK_KEY, "total"], "left")


def predict_title(
    table: DataFrame,
    at_gameweek: int = 19,
    min_final_gameweek: int = 30,
    n_folds: int = 3,
) -> DataFrame:
    """Predict each team's probability of winning its league, as of `at_gameweek`.

    Includes only leagues polled through at least `min_final_gameweek`. Leagues are hashed into
    folds, and each fold is scored by a model trained on the other folds.
    """
    totals = filter_not_null(table, "total").select(
        *TEAM_GAMEWEEK_KEY, "event_total", "total"
    )
    standing = F.struct("gameweek_no", "total")
    teams = totals.groupBy(*TEAM_KEY).agg(F.max(standing).alias("finish"))
    outcomes = (
        with_group_aggregates(teams, LEAGUE_KEY, best=max_aggregate("finish"))
        .filter(F.col("best.gameweek_no") >= min_final_gameweek)
        .select(*TEAM_KEY, (F.col("finish") == F.col("best")).alias("won"))
    )
    contenders = (
        with_score_spread(totals.filter(F.col("gameweek_no") <= at_gameweek))
        .withColumns(_build_form_features(through=0))
        .filter(F.col("gameweek_no") == at_gameweek)
        .join(outcomes, TEAM_KEY)
    )
    examples = materialize(_with_title_odds(materialize(contenders)))

    features = [
        F.col("log_odds"),
        F.col("deficit"),
        F.col("recent_form") - F.col("season_form"),
    ]
    fold = F.pmod(F.xxhash64("league_id"), F.lit(n_folds))
    fold_probs = [
        fit_probability(examples.filter(fold != i), features, "won")
        for i in range(n_folds)
    ]
    # Apply a lower bound to avoid dividing by zero when normalising within a league.
    prob = F.greatest(F.array(*fold_probs)[fold.cast("int")], F.lit(1e-12))
    scored = with_group_aggregates(
        examples.withColumn("chance", prob), LEAGUE_KEY, field=sum_aggregate("chance")
    )
    return scored.select(
        *TEAM_KEY, "won", (F.col("chance") / F.col("field")).alias("title_probability")
    )


def _with_title_odds(contenders: DataFrame) -> DataFrame:
    """Add each team's scaled `deficit` to the league leader and its `log_odds` of winning."""
    deficit = (F.col("top_total") - F.col("total")) / _HALF_SEASON_SWING
    with_top_total = with_group_aggregates(
        contenders, LEAGUE_KEY, top_total=max_aggregate("total")
    )
    weight = F.exp(-F.col("deficit"))
    with_weight_sum = with_group_aggregates(
        with_top_total.withColumn("deficit", deficit),
        LEAGUE_KEY,
        all=sum_aggregate(weight),
    )
    rival_weight = F.greatest(F.col("all") - weight, F.lit(1e-3))
    return with_weight_sum.withColumn(
        "log_odds", -F.col("deficit") - F.log(rival_weight)
    )

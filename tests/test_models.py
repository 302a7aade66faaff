"""Test models and sketches against brute-force references or by accuracy on held-out data."""

from collections import defaultdict
from datetime import timedelta
from statistics import mean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.analytics.queries import approx_active_teams, approx_score_quantiles
from ladderlog.analytics.sketches import frequent_team_names
from ladderlog.models import forecasts, queries, ratings, similarity
from ladderlog.models.idle import detect_idle_teams
from ladderlog.operators.calendar import Calendar
from ladderlog.schemas import TEAM_KEY, TEAM_GAMEWEEK_KEY, typed
from ladderlog.sources.dataset import Dataset
from ladderlog.sql_specs import load_sql_spec
from tests.support import at, make_df, collect_sorted_rows, run_sql

PROFILE_SCHEMA = "league_id bigint, league_entry bigint, profile array<double>"


def load_scores(data_dir: str) -> pd.DataFrame:
    return run_sql(load_sql_spec("scored_gameweeks"), data_dir).to_pandas()


def collect_by_team(df: DataFrame) -> pd.DataFrame:
    return df.toPandas().set_index(TEAM_KEY).sort_index()


def perturb_scores(df: DataFrame, condition: str) -> DataFrame:
    """Alter the points and ranks of rows that match the SQL condition."""
    columns = ["event_total", "total", "rank"]
    return df.withColumns(
        {c: F.expr(f"IF({condition}, 5000 - {c}, {c})") for c in columns}
    )


@pytest.fixture(scope="module")
def table(spark, small_dir) -> DataFrame:
    return Dataset(spark, small_dir).nameless_gameweeks.checkpoint()


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_ratings_match_reference_elo(spark, awkward_dir, monkeypatch, broadcast_limit):
    monkeypatch.setattr(ratings, "MAX_LISTED_GROUPS", broadcast_limit)
    history = defaultdict(lambda: [1500.0])
    for (league, _), rows in load_scores(awkward_dir).groupby(
        ["league_id", "gameweek_no"]
    ):
        points = {
            (league, team): n for team, n in zip(rows.league_entry, rows.event_total)
        }
        previous = {team: history[team][-1] for team in points}
        for team, score in points.items():
            if opponents := [opp for opp in points if opp != team]:
                win_rate = mean(
                    (score > points[opp]) + (score == points[opp]) / 2
                    for opp in opponents
                )
                rating_diff = mean(previous[opp] for opp in opponents) - previous[team]
                history[team].append(
                    previous[team]
                    + 32 * (win_rate - 1 / (1 + 10 ** (rating_diff / 400)))
                )

    expected = [
        (elos[-1], max(elos), len(elos) - 1) for _, elos in sorted(history.items())
    ]
    np.testing.assert_allclose(
        collect_by_team(queries.team_ratings(spark, awkward_dir)), expected
    )


def test_strength_matches_reference_alternating_least_squares(spark, awkward_dir):
    rows = load_scores(awkward_dir).assign(effect=0.0)
    for _ in range(10):
        rows["strength"] = rows.event_total - rows.effect
        rows["strength"] = rows.groupby(TEAM_KEY).strength.transform("mean")
        rows["effect"] = (
            (rows.event_total - rows.strength).groupby(rows.gameweek).transform("mean")
        )
    expected = rows.groupby(TEAM_KEY).agg(
        {"event_total": ["count", "mean"], "strength": "first"}
    )
    result = collect_by_team(queries.adjusted_team_strength(spark, awkward_dir))
    np.testing.assert_allclose(result, expected, atol=1e-9)


def test_predicted_points_beat_training_mean_baseline(spark, season_dir):
    scores = load_scores(season_dir)
    result = queries.predict_next_points(spark, season_dir).toPandas()
    baseline = scores[scores.gameweek_no <= 28].event_total.mean()
    assert len(result) == (scores.gameweek_no > 28).sum()
    mae = (result.event_total - result.predicted_points).abs().mean()
    assert mae <= 0.95 * (result.event_total - baseline).abs().mean()


def test_climb_probabilities_beat_training_base_rate(spark, season_dir):
    rows = run_sql(load_sql_spec("gameweek_standings"), season_dir).to_pandas()
    rows = rows.dropna(subset=["rank", "last_rank"])
    result = queries.predict_progress(spark, season_dir).toPandas()
    baseline = (rows[rows.gameweek_no <= 28].progress == "green").mean()
    assert len(result) == (rows.gameweek_no > 28).sum()
    brier_score = ((result.climbed - result.climb_probability) ** 2).mean()
    assert brier_score <= 0.9 * ((result.climbed - baseline) ** 2).mean()


def test_title_probabilities_beat_uniform_baseline(spark, season_dir):
    result = queries.predict_title(spark, season_dir).toPandas()
    baseline = 1 / result.groupby("league_id").won.transform("size")
    brier_score = ((result.won - result.title_probability) ** 2).mean()
    assert brier_score <= 0.75 * ((result.won - baseline) ** 2).mean()


def test_title_outcomes_and_probability_sums_on_edge_case_rows(spark, awkward_dir):
    rows = (
        run_sql(load_sql_spec("gameweek_standings"), awkward_dir)
        .to_pandas()
        .dropna(subset="total")
    )
    rows["last"] = rows.groupby("league_id").gameweek_no.transform("max")
    final = rows[rows.gameweek_no == rows["last"]]
    winners = final[final.total == final.groupby("league_id").total.transform("max")]
    teams = (
        rows[(rows.gameweek_no == 19) & (rows["last"] >= 30)].set_index(TEAM_KEY).index
    )

    result = collect_by_team(queries.predict_title(spark, awkward_dir))
    assert result.won.to_dict() == {
        team: team in winners.set_index(TEAM_KEY).index for team in teams
    }
    np.testing.assert_allclose(result.groupby("league_id").title_probability.sum(), 1)


@pytest.mark.parametrize(
    ("predict", "forecast"),
    [
        (forecasts.predict_next_points, "predicted_points"),
        (forecasts.predict_progress, "climb_probability"),
    ],
)
class TestWeeklyForecasts:
    def test_no_leakage_from_target_gameweek(self, table, predict, forecast):
        def predict_through_gw31(df: DataFrame) -> pd.Series:
            result = predict(df).where("gameweek_no <= 31").toPandas()
            return result.set_index(TEAM_GAMEWEEK_KEY).sort_index()[forecast]

        perturbed_df = perturb_scores(table, "gameweek_no >= 31")
        np.testing.assert_allclose(
            predict_through_gw31(perturbed_df), predict_through_gw31(table), atol=1e-7
        )

    @pytest.mark.parametrize("train_through", [0, 1, 28])
    def test_predictions_are_finite_with_limited_training_data(
        self, spark, awkward_dir, predict, forecast, train_through
    ):
        gameweeks_df = Dataset(spark, awkward_dir).nameless_gameweeks
        predictions = predict(gameweeks_df, train_through).toPandas()[forecast]
        assert len(predictions) > 0 and np.isfinite(predictions).all()


def test_title_probabilities_have_no_leakage_from_own_league_outcome(table):
    before = collect_by_team(forecasts.predict_title(table))
    league, _ = before.index[0]
    perturbed_df = perturb_scores(table, f"league_id = {league} AND gameweek_no > 19")
    before = before.loc[league]
    after = collect_by_team(forecasts.predict_title(perturbed_df)).loc[league]
    assert not after.won.equals(before.won)
    np.testing.assert_allclose(
        after.title_probability, before.title_probability, atol=1e-7
    )


def test_clusters_are_compact_and_features_match_reference(spark, season_dir):
    result = collect_by_team(queries.cluster_teams(spark, season_dir))
    teams = (
        load_scores(season_dir)
        .groupby(TEAM_KEY)
        .filter(lambda rows: len(rows) >= 10)
        .groupby(TEAM_KEY)
    )
    points = teams.event_total
    rank_change_rate = teams.progress.agg(lambda flags: (flags != "").mean())
    features = np.c_[
        points.median(), points.quantile(0.75) - points.quantile(0.25), rank_change_rate
    ]
    np.testing.assert_allclose(result.drop(columns="cluster"), features)

    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.cluster) == set(range(5))
    centroids = np.array([scaled[result.cluster == n].mean(axis=0) for n in range(5)])
    distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(scaled)), result.cluster].sum() <= (scaled**2).sum() / 2
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.9


def test_detects_idle_teams_but_not_slumps_or_early_polls(spark):
    rng = np.random.default_rng(3)
    weeks = np.arange(1, 31)
    calendar = Calendar(
        {int(n): at("2025-08-08") + timedelta(weeks=int(n)) for n in weeks}
    )
    multipliers = {
        "steady": np.ones(30),
        "idle": np.where(weeks >= 16, 0.5, 1),
        "slump": np.where((weeks >= 10) & (weeks < 22), 0.5, 1),
        "polled_early": np.where(weeks >= 16, 0.3, 1),
    }
    scenarios = (
        ["steady"] * 400 + ["idle"] * 40 + ["slump"] * 20 + ["polled_early"] * 20
    )
    rows = []
    for team, scenario in enumerate(scenarios):
        for week, points in zip(
            weeks.tolist(), multipliers[scenario] * rng.normal(50, 10, 30)
        ):
            poll_delay = timedelta(
                hours=5 if scenario == "polled_early" and week >= 16 else 120
            )
            rows.append(
                (1, team, week, int(points), calendar.deadlines[week] + poll_delay)
            )
    schema = (
        f"{typed([*TEAM_GAMEWEEK_KEY, 'event_total'], 'bigint')}, updated_at timestamp"
    )

    detected = detect_idle_teams(make_df(spark, schema, rows), calendar).toPandas()
    is_idle = detected.league_entry.map(lambda team: scenarios[team] == "idle")
    assert is_idle.sum() >= 38 and (~is_idle).sum() <= 2
    assert (detected[is_idle].idle_since_gameweek_no - 16).abs().mean() < 1


def assert_valid_neighbours(
    result: pd.DataFrame, profiles: pd.DataFrame, min_recall: float
) -> None:
    """Check recall and that each team has five distinct cross-league neighbours, nearest first."""
    vectors = profiles.to_numpy()
    leagues = profiles.index.get_level_values("league_id")
    assert len(result) == 5 * len(profiles)
    hits = 0
    for team, rows in result.sort_values("position").groupby(TEAM_KEY):
        distances = np.linalg.norm(
            vectors - vectors[profiles.index.get_loc(team)], axis=1
        )
        distances[leagues == team[0]] = np.inf
        neighbour_indices = profiles.index.get_indexer(
            [*zip(rows.other_league_id, rows.other_league_entry)]
        )
        assert len(set(neighbour_indices)) == 5 and rows.position.tolist() == [
            1,
            2,
            3,
            4,
            5,
        ]
        assert np.allclose(rows.distance, distances[neighbour_indices])
        assert rows.distance.is_monotonic_increasing
        hits += (
            distances[neighbour_indices] <= np.partition(distances, 4)[4] + 1e-9
        ).sum()
    assert hits >= min_recall * len(result)


def test_similar_teams_on_full_season(spark, season_dir):
    points = load_scores(season_dir).pivot(
        index=TEAM_KEY, columns="gameweek_no", values="event_total"
    )
    profiles = (points - points.mean())[points.count(axis=1) >= 10].fillna(0)
    assert_valid_neighbours(
        queries.similar_teams(spark, season_dir).toPandas(), profiles, 0.8
    )


def test_neighbours_across_cells_and_tiles_with_league_and_profile_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "_TILE_TEAMS", 60)
    vectors = np.random.default_rng(4).normal(size=(2_400, 12))
    vectors[::3] = vectors[0]
    teams = [(0 if n < 800 else n // 8, n) for n in range(len(vectors))]
    df = make_df(
        spark,
        PROFILE_SCHEMA,
        [(*team, vec) for team, vec in zip(teams, vectors.tolist())],
    )
    result = similarity.nearest_profiles(df, 5).toPandas()
    profiles = pd.DataFrame(vectors, pd.MultiIndex.from_tuples(teams, names=TEAM_KEY))
    assert_valid_neighbours(result, profiles, 0.8)


def test_nearest_profiles_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        *((1, team, [float(team)]) for team in range(20)),
        (2, 50, [3.0]),
        (2, 51, [90.0]),
    ]
    result = similarity.nearest_profiles(make_df(spark, PROFILE_SCHEMA, rows), 5)
    counts_df = result.groupBy(*TEAM_KEY).count().select("league_id", "count")
    assert collect_sorted_rows(counts_df) == [(1, 2)] * 20 + [(2, 5)] * 2


def test_active_team_estimates_are_within_five_percent(spark, season_dir):
    exact_sql = """
        WITH days AS (
            SELECT DISTINCT updated_at::DATE AS day, (league_id, league_entry) AS team
            FROM standings_log WHERE league_entry IS NOT NULL
        )
        SELECT DISTINCT day, count(*) OVER (PARTITION BY day) AS daily_teams,
               count(DISTINCT team) OVER (ORDER BY day RANGE INTERVAL 6 DAY PRECEDING) AS weekly
        FROM days
    """
    expected = run_sql(exact_sql, season_dir).to_pandas().set_index("day").sort_index()
    estimates = (
        approx_active_teams(spark, season_dir).toPandas().set_index("day").sort_index()
    )
    assert estimates.index.tolist() == expected.index.tolist()
    np.testing.assert_allclose(estimates, expected, rtol=0.05)


def test_score_quantiles_are_observed_values_within_rank_tolerance(spark, season_dir):
    estimates = (
        approx_score_quantiles(spark, season_dir).toPandas().set_index("gameweek_no")
    )
    gameweeks = load_scores(season_dir).groupby("gameweek_no").event_total
    assert estimates.scores.to_dict() == gameweeks.size().to_dict()
    for gameweek_no, scores in gameweeks:
        for name, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            estimate = estimates.loc[gameweek_no, name]
            assert (scores == estimate).any()
            assert (scores < estimate).sum() <= (quantile + 0.005) * len(scores) + 1
            assert (scores <= estimate).sum() >= (quantile - 0.005) * len(scores) - 1


def test_frequent_team_names_includes_name_at_exact_threshold(spark):
    names = (
        [" Otters", "OTTERS"] * 28
        + ["Kettles"] * 55
        + [f"Team {n}" for n in range(689)]
    )
    rosters = make_df(
        spark, "entry_name string", [(name,) for name in [*names, None, " "]]
    )
    assert collect_sorted_rows(
        frequent_team_names(rosters.repartition(4), share=0.07)
    ) == [("otters", 56)]

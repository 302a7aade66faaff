"""Query entry points that run the season analytics on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from ladderlog.analytics import history, leagues, managers, overall, sketches, teams
from ladderlog.operators.gameweeks import get_latest_updates
from ladderlog.sources.archive import deduplicate_archive
from ladderlog.sources.dataset import Dataset
from ladderlog.workspace import materialize


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's five-gameweek rolling mean score and rank it within the league."""
    return teams.team_form(Dataset(spark, data_dir).nameless_gameweeks)


def progress_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's streaks of consecutive rank gains or losses."""
    return teams.progress_streaks(Dataset(spark, data_dir).nameless_gameweeks)


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's score statistics and its best and worst gameweeks."""
    return teams.team_season_stats(Dataset(spark, data_dir).points)


def rank_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team with its season's ranks and scores as arrays, for charts."""
    dataset = Dataset(spark, data_dir)
    return teams.rank_chart(dataset.nameless_gameweeks, dataset.calendar)


def fill_gameweek_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each team's standings over unpolled gameweeks."""
    dataset = Dataset(spark, data_dir)
    return teams.fill_gameweek_gaps(dataset.nameless_gameweeks, dataset.calendar)


def season_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's current and previous seasons."""
    dataset = Dataset(spark, data_dir)
    return teams.season_comparison(
        dataset.nameless_gameweeks, deduplicate_archive(dataset.season_archive)
    )


def progress_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative progress leaderboard as of each gameweek."""
    return leagues.progress_race(Dataset(spark, data_dir).nameless_gameweeks)


def leader_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak in which a team led its league, with its largest lead."""
    dataset = Dataset(spark, data_dir)
    return leagues.leader_spells(dataset.reusable(dataset.points))


def league_competitiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league's points spread and rate of rank changes."""
    return leagues.league_competitiveness(Dataset(spark, data_dir).nameless_gameweeks)


def gameweek_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rank changes and find the biggest movers per league and gameweek."""
    return leagues.gameweek_movers(Dataset(spark, data_dir).nameless_gameweeks)


def all_play_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record as if it played every other team in its league every gameweek."""
    dataset = Dataset(spark, data_dir)
    return leagues.all_play_record(dataset.reusable(dataset.points))


def rival_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points gap and head-to-head record against the team directly above it."""
    dataset = Dataset(spark, data_dir)
    return leagues.rival_head_to_head(dataset.reusable(dataset.points))


def monthly_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's top-scoring teams per month."""
    dataset = Dataset(spark, data_dir)
    return leagues.monthly_winners(dataset.points, dataset.calendar)


def overall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams across all leagues for each gameweek."""
    dataset = Dataset(spark, data_dir)
    return overall.overall_ranking(dataset.reusable(dataset.points))


def top_gameweek_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest scores per gameweek across all leagues."""
    return overall.top_gameweek_scores(Dataset(spark, data_dir).gameweeks)


def points_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores by league size and month, with subtotals."""
    dataset = Dataset(spark, data_dir)
    return overall.points_rollup(dataset.points, dataset.calendar)


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of team names."""
    return history.team_name_history(Dataset(spark, data_dir).log)


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams that joined or left a league between consecutive recorded gameweeks."""
    dataset = Dataset(spark, data_dir)
    return history.roster_changes(
        materialize(get_latest_updates(dataset.gameweek_polls))
    )


def settle_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each gameweek's final standings from the next gameweek."""
    dataset = Dataset(spark, data_dir)
    return history.settle_gameweeks(dataset.nameless_gameweeks, dataset.calendar)


def standings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time standings at the start of each month, September 2025 to June 2026."""
    return history.standings_as_of(
        Dataset(spark, data_dir).log, history.get_month_starts(2025, 9, 10)
    )


def manager_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank managers by progress points summed across all their teams."""
    dataset = Dataset(spark, data_dir)
    return managers.manager_leaderboard(dataset.rosters, dataset.nameless_gameweeks)


def similar_manager_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of manager names with a Levenshtein distance of 1."""
    return managers.similar_manager_names(Dataset(spark, data_dir).rosters)


def league_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group leagues into connected components linked by shared managers."""
    return managers.league_networks(Dataset(spark, data_dir).rosters)


def approx_active_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct teams polled per day and in the trailing week."""
    return sketches.approx_active_teams(Dataset(spark, data_dir).log)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles per gameweek."""
    return sketches.approx_score_quantiles(Dataset(spark, data_dir).points)


def frequent_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent team names across all leagues."""
    return sketches.frequent_team_names(Dataset(spark, data_dir).rosters)

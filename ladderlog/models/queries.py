"""Entry points that run each model on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from ladderlog.models import clusters, forecasts, idle, ratings, similarity, strength
from ladderlog.sources.dataset import Dataset


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo-style rating from its scores against the rest of its league."""
    dataset = Dataset(spark, data_dir)
    return ratings.team_ratings(dataset.reusable(dataset.points), dataset.calendar)


def adjusted_team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's scoring strength, adjusted for gameweek difficulty."""
    return strength.adjusted_team_strength(Dataset(spark, data_dir).points)


def predict_next_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual scores for the gameweeks after 28."""
    return forecasts.predict_next_points(Dataset(spark, data_dir).points)


def predict_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's probability of a rank gain, and the outcome, per gameweek after 28."""
    return forecasts.predict_progress(Dataset(spark, data_dir).nameless_gameweeks)


def predict_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's mid-season probability of winning its league, and the outcome."""
    dataset = Dataset(spark, data_dir)
    return forecasts.predict_title(dataset.reusable(dataset.points))


def cluster_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into five clusters by scoring level, consistency and rank change frequency."""
    return clusters.cluster_teams(Dataset(spark, data_dir).nameless_gameweeks)


def detect_idle_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams whose manager has stopped playing, and when they became idle."""
    dataset = Dataset(spark, data_dir)
    return idle.detect_idle_teams(dataset.nameless_gameweeks, dataset.calendar)


def similar_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each team, find the five teams in other leagues with the most similar weekly scores."""
    dataset = Dataset(spark, data_dir)
    return similarity.similar_teams(dataset.points, dataset.calendar)

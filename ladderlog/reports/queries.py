"""Entry points that run the dashboard reports on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from ladderlog.plans.rebuild import rebuild_gameweeks
from ladderlog.reports import dashboard
from ladderlog.reports.publish import publish_reports
from ladderlog.schemas import TEAM_KEY
from ladderlog.sources.dataset import Dataset
from ladderlog.sources.store import Store
from ladderlog.workspace import new_scratch_path


def last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest poll timestamp for each league."""
    return dashboard.last_update(Dataset(spark, data_dir).log)


def progress_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's flag counts and progress points, without names or positions."""
    return dashboard.aggregate_progress_totals(
        Dataset(spark, data_dir).nameless_gameweeks
    )


def team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null team and manager name for each team."""
    return (
        Dataset(spark, data_dir)
        .gameweeks.groupBy(*TEAM_KEY)
        .agg(*dashboard.latest_names())
    )


def team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's leaderboard, with counts of rank gains, rank drops and top scores."""
    return dashboard.team_summary(Dataset(spark, data_dir).gameweeks)


def latest_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's standings for its latest gameweek, with rank movement as symbols."""
    return dashboard.latest_standings(Dataset(spark, data_dir).latest_rows)


def filter_gameweek(
    spark: SparkSession, data_dir: str, label: str = "GW19"
) -> DataFrame:
    """Return each league's standings for one gameweek, by default the season midpoint."""
    return dashboard.get_gameweek_standings(
        Dataset(spark, data_dir).gameweek(label), label
    )


def standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's standings for every gameweek, numbered oldest first and newest first."""
    dataset = Dataset(spark, data_dir)
    return dashboard.standings_history(dataset.reusable(dataset.gameweeks))


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four reports with display headers and return statistics for each written column."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    if dataset.is_store:
        store.gameweeks.replace(dataset.gameweeks)
    else:
        rebuild_gameweeks(store, dataset.log, dataset.calendar)
    return publish_reports(
        dataset.log, store.gameweeks.read(), new_scratch_path(spark, "dashboard")
    )

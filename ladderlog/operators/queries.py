"""Standalone queries that run individual load steps on a dataset, for tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlog.functions.labels import BLANK
from ladderlog.functions.times import EPOCH
from ladderlog.operators import gameweeks, log, snapshots
from ladderlog.schemas import LEAGUE_KEY, NAME_COLUMNS, SNAPSHOT_KEY, STANDING_COLUMNS
from ladderlog.sources.calendar_documents import validate_calendars, get_latest_calendar
from ladderlog.sources.dataset import Dataset
from ladderlog.sources.league_documents import (
    validate_and_quarantine_documents,
    filter_valid_documents,
)
from ladderlog.sources.store import Store
from ladderlog.workspace import materialize


def _accepted_documents(dataset: Dataset) -> DataFrame:
    return filter_valid_documents(
        validate_and_quarantine_documents(
            dataset.league_documents, Store.scratch(dataset.spark)
        )
    )


def flatten_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the `standings` of valid documents into timestamped rows, without names."""
    return snapshots.flatten_standings(_accepted_documents(Dataset(spark, data_dir)))


def flatten_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the `league_entries` of valid documents into rows."""
    return snapshots.flatten_entries(_accepted_documents(Dataset(spark, data_dir)))


def join_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows with their historical names replaced by the current roster names."""
    dataset = Dataset(spark, data_dir)
    return snapshots.join_entries(
        dataset.log.drop(*NAME_COLUMNS), dataset.rosters, "league_id"
    )


def snapshot_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert landed documents to named, timestamped, flagged log rows; quarantine invalid ones."""
    return snapshots.build_snapshot_rows(_accepted_documents(Dataset(spark, data_dir)))


def read_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manually entered records as timestamped standings, without names or flags."""
    return snapshots.records_to_standings(Dataset(spark, data_dir).backfill_records)


def backfill_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert backfill records to log rows with current names, a midnight timestamp and flags."""
    dataset = Dataset(spark, data_dir)
    return snapshots.build_backfill_rows(dataset.backfill_records, dataset.rosters)


def flag_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows with top-scorer and progress flags."""
    return snapshots.flag_snapshots(Dataset(spark, data_dir).log)


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the flagged standings from the log, backfill records and landed documents."""
    sources = [flag_best, backfill_standings, snapshot_standings]
    return snapshots.union_snapshots(*(source(spark, data_dir) for source in sources))


def has_initial_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each known league's log extends back to the cutoff and so needs no backfill."""
    dataset = Dataset(spark, data_dir)
    leagues = dataset.league_documents.select(*LEAGUE_KEY).union(
        dataset.backfill_records.select(*LEAGUE_KEY)
    )
    return log.initial_data_status(dataset.log_so_far, leagues)


def max_event_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest score and the top scorers of each snapshot."""
    return log.top_scorers(Dataset(spark, data_dir).log)


def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows with their gameweek number, which is null before the season."""
    dataset = Dataset(spark, data_dir)
    return dataset.log.withColumn(
        "gameweek_no", dataset.calendar.gameweek_of("updated_at")
    )


def latest_update_per_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest poll timestamp per team and gameweek."""
    return gameweeks.get_latest_updates(Dataset(spark, data_dir).gameweek_polls)


def label_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows, labelling each team's latest poll per gameweek by the stored calendar."""
    dataset = Dataset(spark, data_dir)
    return gameweeks.label_latest(dataset.log, dataset.calendar)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate log rows for the gameweek table, including ties and duplicates."""
    return label_latest(spark, data_dir).filter(F.col("gameweek") != BLANK)


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log to one row per team and gameweek, without adding flags."""
    dataset = Dataset(spark, data_dir)
    return gameweeks.deduplicate_team_gameweeks(
        gameweeks.assign_team_gameweeks(dataset.log, dataset.calendar)
    )


def assign_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows, labelling each team's latest poll per gameweek by the latest calendar."""
    dataset = Dataset(spark, data_dir)
    calendar = get_latest_calendar(validate_calendars(dataset.calendar_documents))
    return gameweeks.label_latest(dataset.log, calendar)


def latest_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and label of each league's latest gameweek."""
    return gameweeks.get_latest_gameweeks(Dataset(spark, data_dir).gameweek_polls)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest poll timestamp in each league's gameweek rows, defaulting to the epoch."""
    dataset = Dataset(spark, data_dir)
    default_marks = dataset.log.select(*LEAGUE_KEY, F.lit(EPOCH))
    return gameweeks.get_high_water_marks(
        dataset.gameweek_polls.select(*SNAPSHOT_KEY).union(default_marks)
    )


def rows_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged and landed rows that a high-water mark refresh would ingest."""
    dataset = Dataset(spark, data_dir)
    standings = dataset.log.select(*STANDING_COLUMNS)
    if dataset.has("league_documents"):
        standings = standings.union(
            materialize(snapshot_standings(spark, data_dir).select(*STANDING_COLUMNS))
        )
    return gameweeks.rows_after_mark(
        standings, gameweeks.get_high_water_marks(dataset.gameweek_polls)
    )

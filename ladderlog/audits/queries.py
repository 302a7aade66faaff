"""Queries that run each audit against a dataset."""

from pyspark.sql import DataFrame, SparkSession

from ladderlog.audits import calendars, gameweeks, log, payloads
from ladderlog.operators.gameweeks import get_latest_updates
from ladderlog.sources.calendar_documents import validate_calendars
from ladderlog.sources.dataset import Dataset
from ladderlog.sources.league_documents import (
    validate_documents,
    filter_valid_documents,
)


def log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, conflicting, incomplete and preseason rows per league."""
    dataset = Dataset(spark, data_dir)
    return log.log_quality(dataset.log, dataset.calendar)


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving rows and load delay per league."""
    return log.late_row_report(Dataset(spark, data_dir).log)


def rank_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported ranks that are inconsistent with the points in the same snapshot."""
    return log.rank_audit(Dataset(spark, data_dir).log)


def score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls where the API revised a team's score downward."""
    dataset = Dataset(spark, data_dir)
    return log.score_corrections(dataset.log, dataset.calendar)


def missing_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gameweek ranges in which a league was never polled and needs a backfill."""
    dataset = Dataset(spark, data_dir)
    return gameweeks.missing_gameweeks(
        dataset.gameweek_polls, dataset.log, dataset.calendar
    )


def unfinished_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gameweeks in which a league was last polled before the scores were final."""
    dataset = Dataset(spark, data_dir)
    return gameweeks.unfinished_gameweeks(
        get_latest_updates(dataset.gameweek_polls), dataset.calendar
    )


def carry_over_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gameweeks whose total or last rank is inconsistent with the previous gameweek."""
    return gameweeks.carry_over_audit(Dataset(spark, data_dir).nameless_gameweeks)


def backfill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manually entered backfill records against the log."""
    dataset = Dataset(spark, data_dir)
    return gameweeks.backfill_reconciliation(
        dataset.backfill_records, dataset.points, dataset.calendar
    )


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scores that are outliers among all teams' scores in the same gameweek."""
    return gameweeks.score_outliers(Dataset(spark, data_dir).points)


def calendar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deadlines that the API added, removed or moved between consecutive fetches."""
    validated_calendars = validate_calendars(
        Dataset(spark, data_dir).calendar_documents
    )
    return calendars.calendar_revisions(validated_calendars)


def calendar_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows that each fetched calendar would drop or relabel."""
    dataset = Dataset(spark, data_dir)
    validated_calendars = validate_calendars(dataset.calendar_documents)
    return calendars.calendar_impact(dataset.log, dataset.calendar, validated_calendars)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in API payloads, with first and last seen times."""
    return payloads.payload_schema_drift(Dataset(spark, data_dir).league_documents)


def entry_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams with a missing or duplicate entry or standing in a valid document."""
    validated_documents = validate_documents(Dataset(spark, data_dir).league_documents)
    return payloads.entry_mismatches(filter_valid_documents(validated_documents))

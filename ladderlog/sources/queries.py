"""Entry points for file I/O on a dataset. Files are written to the shared checkpoint directory."""

from pyspark.sql import DataFrame, SparkSession

from ladderlog.schemas import CALENDAR_DOCUMENT_SCHEMA, LEAGUE_DOCUMENT_SCHEMA
from ladderlog.sources.archive import import_archive
from ladderlog.sources.calendar_documents import (
    build_calendar_intervals,
    validate_and_quarantine_calendars,
)
from ladderlog.sources.dataset import Dataset
from ladderlog.sources.landing import write_to_landing, read_landed
from ladderlog.sources.league_documents import (
    validate_and_quarantine_documents,
    build_validation_report,
)
from ladderlog.sources.log_csv import read_log_csv, write_log_csv
from ladderlog.sources.store import Store
from ladderlog.workspace import new_scratch_path


def read_league_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read league documents from JSON files, validate them, and quarantine invalid ones."""
    landing_dir = new_scratch_path(spark, "landing")
    write_to_landing(Dataset(spark, data_dir).league_documents, landing_dir)
    documents = read_landed(spark.read, landing_dir, LEAGUE_DOCUMENT_SCHEMA)
    return build_validation_report(
        validate_and_quarantine_documents(documents, Store.scratch(spark))
    )


def read_calendar_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read calendars from JSON files and convert each valid one to gameweek intervals."""
    landing_dir = new_scratch_path(spark, "landing")
    write_to_landing(Dataset(spark, data_dir).calendar_documents, landing_dir)
    documents = read_landed(spark.read, landing_dir, CALENDAR_DOCUMENT_SCHEMA)
    return build_calendar_intervals(
        validate_and_quarantine_calendars(documents, Store.scratch(spark))
    )


def export_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as CSV with ISO-8601 timestamps, and read it back."""
    export_dir = new_scratch_path(spark, "export")
    write_log_csv(Dataset(spark, data_dir).log, export_dir)
    return read_log_csv(spark, export_dir)


def import_season_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate last season from the legacy store, keeping one row per team and gameweek."""
    return import_archive(Dataset(spark, data_dir).season_archive, Store.scratch(spark))

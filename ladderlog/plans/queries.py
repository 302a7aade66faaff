"""Dry runs of the batch jobs: each loads a dataset into a scratch store and returns the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlog.operators.snapshots import flatten_entries
from ladderlog.plans.calendar_change import change_calendar
from ladderlog.plans.daily_load import LoadInputs, backfill, run_daily_load
from ladderlog.plans.rebuild import rebuild_gameweeks
from ladderlog.plans.retention import expire_snapshots, store_compacted_log
from ladderlog.plans.roster import read_roster, upsert_roster
from ladderlog.plans.seasons import SeasonStores, get_season_calendars
from ladderlog.schemas import FLAG_COLUMNS, STANDING_COLUMNS
from ladderlog.sources.archive import extract_archived_polls
from ladderlog.sources.calendar_documents import (
    validate_calendars,
    get_latest_calendar,
    validate_and_quarantine_calendars,
)
from ladderlog.sources.dataset import Dataset
from ladderlog.sources.league_documents import (
    validate_documents,
    validate_and_quarantine_documents,
    filter_valid_documents,
)
from ladderlog.sources.store import Store


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gameweek table after backfilling, appending landed snapshots and rebuilding."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    store.append_to_log(dataset.log)
    run_daily_load(LoadInputs.landed_from(dataset), store)
    return store.gameweeks.read()


def backfill_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows backfilled without rosters, using names from each league's latest document."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    store.append_to_log(dataset.log)
    documents = filter_valid_documents(
        validate_and_quarantine_documents(dataset.league_documents, store)
    )
    with backfill(store, dataset.backfill_records, documents) as backfill_rows:
        append_id = store.append_to_log(backfill_rows)
    return (
        store.log.read()
        .filter(F.col("append_id") == append_id)
        .select(*STANDING_COLUMNS, *FLAG_COLUMNS)
    )


def season_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gameweek table of each season in the log and archive, using its own calendar."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    calendars = get_season_calendars(
        validate_and_quarantine_calendars(dataset.calendar_documents, store)
    )
    polls = dataset.log.select(*STANDING_COLUMNS).union(
        extract_archived_polls(dataset.season_archive, store)
    )
    season_stores = SeasonStores(spark, store.root.uri)
    season_stores.rebuild(polls, calendars)
    return season_stores.read()


def gameweek_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gameweek table from the full log, with one flagged row per team and gameweek."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    rebuild_gameweeks(store, dataset.log, dataset.calendar)
    return store.gameweeks.read()


def apply_calendar_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gameweek table's inserts, updates and deletes from applying the latest calendar."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    latest_calendar = get_latest_calendar(
        validate_calendars(dataset.calendar_documents)
    )
    rebuild_gameweeks(store, dataset.log, dataset.calendar)
    return change_calendar(store, dataset.log, latest_calendar)


def upsert_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster after upserting the names from the landed documents."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    upsert_roster(store, dataset.rosters)
    upsert_roster(
        store,
        flatten_entries(
            filter_valid_documents(validate_documents(dataset.league_documents))
        ),
    )
    return read_roster(store)


def compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to one row per run of consecutive polls with unchanged team metrics."""
    return store_compacted_log(Store.scratch(spark), Dataset(spark, data_dir).log)


def expire_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to a copy of the log and report retained and deleted counts per league."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    store.append_to_log(dataset.log)
    return expire_snapshots(store, dataset.calendar)

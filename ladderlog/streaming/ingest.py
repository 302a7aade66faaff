"""Streaming version of the daily load: ingest documents into the log and the gameweek table."""

from pyspark.sql import DataFrame

from ladderlog.operators.snapshots import build_snapshot_rows
from ladderlog.plans.merge import merge_batch
from ladderlog.sources.league_documents import (
    validate_and_quarantine_documents,
    filter_valid_documents,
)
from ladderlog.sources.store import Store
from ladderlog.sources.table import TableLayout
from ladderlog.streaming.batches import StreamingJob
from ladderlog.workspace import materialize

# Write-ahead record of every fetch whose rows were, or were about to be, appended to the log.
CLAIMED_FETCHES = TableLayout(
    "claimed_fetches",
    "fetch_id bigint, fetched_at timestamp",
    partition="fetch_date",
    day_of="fetched_at",
)


def ingest_snapshots(documents: DataFrame, store: Store) -> StreamingJob:
    """Ingest each valid fetch exactly once, even if redelivered, and quarantine the rest."""

    def process_batch(batch_df: DataFrame) -> None:
        _ingest_batch(batch_df, store)

    return StreamingJob("ingest_snapshots", store, documents, process_batch)


def ingest_gameweeks(documents: DataFrame, store: Store) -> StreamingJob:
    """Ingest like `ingest_snapshots`, then merge into the gameweek table, which must exist."""

    def process_batch(batch_df: DataFrame) -> None:
        snapshots_df = _ingest_batch(batch_df, store)
        merge_batch(
            store, store.log.read(store.log.partitions_of(snapshots_df)), snapshots_df
        )

    return StreamingJob("ingest_gameweeks", store, documents, process_batch)


def _ingest_batch(batch_df: DataFrame, store: Store) -> DataFrame:
    """Idempotently append a batch to the log and return the batch's snapshot rows.

    Fetches are claimed before their rows are written, so an unclaimed fetch is guaranteed to be
    new. A fetch claimed by an earlier delivery or an interrupted attempt may already be fully or
    partially in the log, so only its missing rows are appended.
    """
    store.log.recover()
    valid_df = filter_valid_documents(
        validate_and_quarantine_documents(batch_df, store)
    )
    deduped_df = materialize(valid_df.dropDuplicates(["fetch_id"]))
    snapshots_df = materialize(build_snapshot_rows(deduped_df))

    claims_table = store.table(CLAIMED_FETCHES)
    claimed_df = claims_table.read(claims_table.partitions_of(deduped_df))
    replayed_df = materialize(
        claimed_df.join(deduped_df, "fetch_id", "left_semi").distinct()
    )
    claims_table.append(deduped_df.join(replayed_df, "fetch_id", "left_anti"))

    missing_df = snapshots_df
    if replayed_dates := claims_table.partitions_of(replayed_df):
        existing_df = store.log.read(replayed_dates).join(
            replayed_df, "fetch_id", "left_semi"
        )
        missing_df = snapshots_df.exceptAll(existing_df.select(*snapshots_df.columns))
    store.append_to_log(missing_df)
    return snapshots_df

"""Merge new and late-arriving log rows into the gameweek table, matching a full rebuild."""

from pyspark.sql import DataFrame

from ladderlog.operators.gameweeks import merge_gameweek_rows
from ladderlog.operators.log import PartitionScope, filter_by_days
from ladderlog.sources.store import Store, load_month


def merge_batch(store: Store, log: DataFrame, batch: DataFrame) -> None:
    """Merge a batch that is already in `log`, rewriting only the affected gameweek partitions.

    The merge is idempotent.
    """
    table = store.gameweeks
    calendar = store.calendar()
    table.recover()
    scope = PartitionScope.of(calendar.assign(batch))
    merged = merge_gameweek_rows(
        table.read(scope.gameweeks), batch, filter_by_days(log, scope.days), calendar
    )
    table.rewrite(merged, scope.gameweeks, clustered=True)


def merge_loaded_rows(store: Store) -> int:
    """Merge the rows appended since the last rebuild or merge, batched by month of `loaded_at`.

    New rows are identified by append id, never by timestamp. Progress is checkpointed after each
    batch, so an interrupted run resumes at the next one. Returns the number of batches merged.
    """
    store.log.recover()
    append_id = store.last_append()
    log = store.log.read()
    new_rows = store.unmerged(log)
    months = sorted(
        month for (month,) in new_rows.select(load_month()).distinct().collect()
    )
    for month in months:
        merge_batch(store, log, new_rows.filter(load_month() == month))
        store.record_merged(append_id, month)
    store.record_merged(append_id)
    return len(months)

"""A deduplicated copy of the log for consumers that cannot handle replayed rows."""

from pyspark.sql import DataFrame

from ladderlog.schemas import SNAPSHOT_KEY, STANDING_COLUMNS, STANDING_SCHEMA
from ladderlog.sources.store import Store
from ladderlog.sources.table import TableLayout
from ladderlog.streaming.batches import StreamingJob

DISTINCT_LOG = TableLayout(
    "distinct_log",
    STANDING_SCHEMA,
    partition="snapshot_date",
    day_of="updated_at",
    sort=tuple(SNAPSHOT_KEY),
)


def dedupe_log(log: DataFrame, store: Store) -> StreamingJob:
    """Append each distinct row once, no matter how late its duplicates arrive.

    Without a watermark, `dropDuplicates` would keep the whole log in the state store. This job
    deduplicates against the output table instead, as duplicates always share a date partition.
    """
    return StreamingJob(
        "dedupe_log",
        store,
        log.select(*STANDING_COLUMNS),
        store.table(DISTINCT_LOG).append_unseen,
    )

"""Compact the small files that daily and late appends create in the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.sources.store import Store
from ladderlog.workspace import materialize

ROWS_PER_FILE = 500_000


def consolidate_files(store: Store, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact each date partition that has more files than its rows need, leaving data unchanged.

    Other partitions are skipped, so a second run is a no-op. Returns `files_before` for each date.
    A streaming reader of the log treats the rewritten files as newly appended data.
    """
    log = store.log
    log.recover()
    row_files = log.read().select("snapshot_date", F.input_file_name().alias("file"))
    partition_stats = materialize(
        row_files.groupBy("snapshot_date").agg(
            F.ceil(F.count("*") / rows_per_file).alias("allowance"),
            F.count_distinct("file").alias("files_before"),
        )
    )
    fragmented = partition_stats.filter(F.col("files_before") > F.col("allowance"))
    max_files_by_date = dict(fragmented.select("snapshot_date", "allowance").collect())
    log.rewrite(
        log.read(max_files_by_date), max_files_by_date, max_files=max_files_by_date
    )
    return partition_stats.drop("allowance")

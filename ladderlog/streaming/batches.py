"""Streaming sources and the `foreachBatch` runner shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ladderlog.schemas import LEAGUE_DOCUMENT_SCHEMA, LOG_SCHEMA
from ladderlog.sources.files import SharedPath
from ladderlog.sources.landing import read_landed
from ladderlog.sources.store import Store
from ladderlog.sources.table import COMPRESSION
from ladderlog.workspace import new_scratch_path


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.options(**options)


def stream_documents(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream league documents from a landing directory."""
    return read_landed(
        _build_stream_reader(spark, files_per_batch), path, LEAGUE_DOCUMENT_SCHEMA
    )


def stream_log(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream log rows appended to a Parquet directory, such as a store's log."""
    reader = _build_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.schema(LOG_SCHEMA).parquet(path)


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame and its micro-batch handler.

    Spark replays the uncommitted batch after a restart, so `handle` must be idempotent.
    """

    name: str
    store: Store
    stream: DataFrame
    handle: Callable[[DataFrame], None]
    output_mode: str = "append"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, running at an interval like `5 minutes` or until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", (self.store.root / "_progress" / self.name).uri
            )
            .foreachBatch(self._handle_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def _handle_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Stage the batch as Parquet, then pass it to the handler.

        Staging avoids recomputing the batch on every action and lets the store's session read it.
        Unlike a stateful stream's session, that session can use adaptive query execution.
        """
        spark = self.store.spark
        staging_path = SharedPath(spark, new_scratch_path(spark, "batch"))
        batch_df.write.parquet(staging_path.uri, compression=COMPRESSION)
        try:
            self.handle(spark.read.schema(batch_df.schema).parquet(staging_path.uri))
        finally:
            staging_path.remove()

"""Read and write landing directories, where the poller stores responses as JSON Lines.

Each line is an envelope with the request's IDs and timestamps, and the raw body in `payload`.
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

# Spark's default write format would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_to_landing(documents: DataFrame, landing_dir: str) -> None:
    """Append documents to a landing directory."""
    writer = documents.write.options(timestampFormat=_TIMESTAMP_FORMAT, timeZone="UTC")
    writer.json(landing_dir, mode="append")


def read_landed(
    reader: DataFrameReader | DataStreamReader, landing_dir: str, schema: str
) -> DataFrame:
    """Read a landing directory with `spark.read` or `spark.readStream`.

    A corrupt record does not fail the read. It is returned with the raw line as its `payload`
    and a null `fetched_at`, so that validation rejects it.
    """
    raw_df = (
        reader.schema(f"{schema}, broken_line string")
        .options(columnNameOfCorruptRecord="broken_line", timeZone="UTC")
        .json(landing_dir)
    )
    corrupt_record_overrides = {
        "payload": F.coalesce("broken_line", "payload"),
        "fetched_at": F.when(F.col("broken_line").isNull(), F.col("fetched_at")),
    }
    return raw_df.withColumns(corrupt_record_overrides).drop("broken_line")

"""Lossless export and import of the log as RFC 4180 CSV.

A null is an empty field and an empty name is `""`, as in PostgreSQL's CSV format.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ladderlog.functions.times import format_instant
from ladderlog.schemas import NAME_COLUMNS, METRIC_COLUMNS, TEAM_KEY, TEAM_FIELDS

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which would be dropped from names that also contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Names may contain line breaks, so the files are not splittable. Cap their size instead.
_ROWS_PER_FILE = 1_000_000


def write_log_csv(log: DataFrame, output_dir: str) -> None:
    """Write every log row to a new directory, with `updated_at` as ISO-8601 `update_text`."""
    export_df = log.select(
        *TEAM_KEY,
        *METRIC_COLUMNS,
        *NAME_COLUMNS,
        format_instant("updated_at").alias("update_text"),
    )
    export_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        output_dir
    )


def read_log_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a CSV export written by `write_log_csv`."""
    # Spark substitutes `nullValue` for empty fields and then nulls every field equal to it, quoted
    # or not. Distinguishing `""` from null requires a sentinel that cannot match any name.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(f"{TEAM_FIELDS}, update_text string").csv(input_dir)

"""Parse and validate league documents: JSON objects with `standings` and `league_entries`."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.strict_json import (
    has_non_empty_array,
    is_object,
    is_string_or_null,
    parse_object,
)
from ladderlog.schemas import (
    ENTRY_NAME_COLUMNS,
    LEAGUE_DOCUMENT_SCHEMA,
    METRIC_COLUMNS,
    typed,
)
from ladderlog.sources.store import Store
from ladderlog.sources.table import TableLayout
from ladderlog.workspace import materialize

VALID = "valid"
QUARANTINE = TableLayout(
    "quarantine/league_documents", f"{LEAGUE_DOCUMENT_SCHEMA}, verdict string"
)

_STANDINGS = f"array<struct<{typed(['league_entry', *METRIC_COLUMNS], 'bigint')}>>"
ENTRIES_TYPE = f"array<struct<id bigint, {typed(ENTRY_NAME_COLUMNS, 'string')}>>"
# Parse names as variants first; with a string schema, Spark would coerce numbers to strings.
_UNCHECKED_ENTRIES = f"array<struct<id bigint, {typed(ENTRY_NAME_COLUMNS, 'variant')}>>"


def validate_documents(documents: DataFrame) -> DataFrame:
    """Parse each document once and assign the first matching `verdict`.

    - `bad_envelope`: `fetch_id`, `league_id` or `fetched_at` is null.
    - `http_error`: the status is not 200, or is missing after a timeout.
    - `malformed`: the payload is not a single complete JSON object.
    - `missing_array`: `standings` or `league_entries` is missing, empty or not an array.
    - `bad_value`: an element is not an object, or a known field has the wrong type.
    - `valid`: all checks passed.

    In valid documents the two parsed arrays replace the payload; rejected documents keep it.
    """
    body = parse_object(
        "payload", f"standings {_STANDINGS}, league_entries {_UNCHECKED_ENTRIES}"
    )
    validated_df = documents.withColumn("body", body).withColumn(
        "verdict", _validation_verdict(F.col("body"))
    )
    is_valid = F.col("verdict") == VALID
    output_columns = {
        "payload": F.when(~is_valid, F.col("payload")),
        "standings": F.when(is_valid, F.col("body.standings")),
        "league_entries": F.when(
            is_valid, F.col("body.league_entries").cast(ENTRIES_TYPE)
        ),
    }
    # Truncate the lineage so downstream filters and branches do not parse the JSON again.
    return materialize(validated_df.withColumns(output_columns).drop("body"))


def _validation_verdict(body: Column) -> Column:
    """Build the verdict, checking validity early so only rejected documents need extra parsing."""
    missing_metadata = (
        F.isnull("fetch_id") | F.isnull("league_id") | F.isnull("fetched_at")
    )
    has_arrays = has_non_empty_array("payload", "standings") & has_non_empty_array(
        "payload", "league_entries"
    )
    return (
        F.when(missing_metadata, "bad_envelope")
        .when(~F.col("http_status").eqNullSafe(200), "http_error")
        .when(_is_valid_payload(body["standings"], body["league_entries"]), VALID)
        .when(~is_object("payload"), "malformed")
        .when(~has_arrays, "missing_array")
        .otherwise("bad_value")
    )


def _is_valid_payload(standings: Column, entries: Column) -> Column:
    def is_valid_entry(entry: Column) -> Column:
        name_checks = (is_string_or_null(entry[name]) for name in ENTRY_NAME_COLUMNS)
        return reduce(and_, name_checks, entry.isNotNull())

    return (
        (F.array_size(standings) > 0)
        & (F.array_size(entries) > 0)
        & F.forall(standings, lambda standing: standing.isNotNull())
        & F.forall(entries, is_valid_entry)
    )


def filter_valid_documents(validated_df: DataFrame) -> DataFrame:
    """Return the league or calendar documents that passed validation."""
    return validated_df.filter(F.col("verdict") == VALID)


def filter_rejected_documents(validated_df: DataFrame) -> DataFrame:
    """Return the league or calendar documents that failed validation."""
    return validated_df.filter(F.col("verdict") != VALID)


def validate_and_quarantine_documents(documents: DataFrame, store: Store) -> DataFrame:
    """Validate documents and append rejected ones, with their verdict, to the quarantine table."""
    validated_df = validate_documents(documents)
    store.table(QUARANTINE).append(filter_rejected_documents(validated_df))
    return validated_df


def build_validation_report(validated_df: DataFrame) -> DataFrame:
    """Return one row per fetch with its verdict and, if valid, the sizes of its two arrays."""
    return validated_df.select(
        "fetch_id",
        "league_id",
        "fetched_at",
        "verdict",
        F.array_size("standings").cast("long").alias("standings_count"),
        F.array_size("league_entries").cast("long").alias("entries_count"),
    ).distinct()

"""Parse and validate calendar documents: JSON objects whose `events` list gameweek deadlines."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlog.functions.labels import gameweek_label
from ladderlog.functions.strict_json import has_non_empty_array, is_object, parse_object
from ladderlog.functions.times import parse_instant, add_elapsed_time
from ladderlog.operators.calendar import Calendar
from ladderlog.schemas import CALENDAR_DOCUMENT_SCHEMA
from ladderlog.sources.landing import read_landed
from ladderlog.sources.league_documents import (
    VALID,
    filter_rejected_documents,
    filter_valid_documents,
)
from ladderlog.sources.store import Store
from ladderlog.sources.table import TableLayout
from ladderlog.workspace import materialize

QUARANTINE = TableLayout(
    "quarantine/calendar_documents", f"{CALENDAR_DOCUMENT_SCHEMA}, verdict string"
)


def validate_calendars(documents: DataFrame) -> DataFrame:
    """Add each document's parsed `events` and its validation `verdict`.

    One invalid event rejects the whole calendar, because dropping only that event would assign
    its polls to the previous gameweek.
    """

    def parse_event(event: Column) -> Column:
        deadline = parse_instant(event["deadline_time"])
        return F.struct(
            event["id"].alias("gameweek_no"), deadline.alias("deadline_time")
        )

    body = parse_object(
        "payload", "events array<struct<id bigint, deadline_time string>>"
    )
    parsed_df = documents.withColumn("events", F.transform(body["events"], parse_event))
    gameweek_numbers = F.col("events.gameweek_no")
    deadlines = F.col("events.deadline_time")
    verdict = (
        F.when(F.isnull("calendar_id") | F.isnull("fetched_at"), "bad_envelope")
        .when(~is_object("payload"), "malformed")
        .when(~has_non_empty_array("payload", "events"), "missing_array")
        .when(
            gameweek_numbers.isNull() | F.exists(gameweek_numbers, F.isnull), "bad_id"
        )
        .when(F.exists(deadlines, F.isnull), "bad_deadline")
        .when(F.array_distinct(gameweek_numbers) != gameweek_numbers, "repeated_id")
        .otherwise(VALID)
    )
    return materialize(parsed_df.withColumn("verdict", verdict))


def validate_and_quarantine_calendars(documents: DataFrame, store: Store) -> DataFrame:
    """Validate calendars and append the full rejected documents to the quarantine table."""
    validated_df = validate_calendars(documents)
    store.table(QUARANTINE).append(filter_rejected_documents(validated_df))
    return validated_df


def build_calendar_intervals(validated_df: DataFrame) -> DataFrame:
    """Build labelled, consecutive gameweek intervals per valid calendar; the last is open-ended."""
    events_df = filter_valid_documents(validated_df).select(
        "calendar_id", F.inline("events")
    )
    deadline_window = Window.partitionBy("calendar_id").orderBy(
        "deadline_time", "gameweek_no"
    )
    return events_df.select(
        "calendar_id",
        "gameweek_no",
        gameweek_label("gameweek_no").alias("gameweek"),
        "deadline_time",
        F.lead("deadline_time").over(deadline_window).alias("next_deadline_time"),
    ).withColumn(
        "end_time", add_elapsed_time("next_deadline_time", timedelta(seconds=-1))
    )


def get_latest_calendar(validated_df: DataFrame) -> Calendar:
    """Return the most recently fetched valid calendar. Raise `CalendarError` if there is none."""
    latest_df = (
        filter_valid_documents(validated_df)
        .orderBy(F.desc("fetched_at"), F.desc("calendar_id"))
        .limit(1)
    )
    return Calendar.from_frame(latest_df.select(F.inline("events")))


def read_landed_calendar(landing_dir: str, store: Store) -> Calendar:
    """Return the latest valid calendar in a landing directory and quarantine invalid ones."""
    documents = read_landed(store.spark.read, landing_dir, CALENDAR_DOCUMENT_SCHEMA)
    return get_latest_calendar(validate_and_quarantine_calendars(documents, store))

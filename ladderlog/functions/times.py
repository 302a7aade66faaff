"""UTC date and timestamp helpers, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderlog.functions import ColumnOrName, to_column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
_HOUR_SECONDS = 3_600
_DAY_SECONDS = 86_400

ISO_INSTANT = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)"


def from_micros(micros: int) -> datetime:
    """Convert a `unix_micros` value to a UTC datetime; collected timestamps lose their zone."""
    return EPOCH + micros * _MICROSECOND


def to_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds, the inverse of `from_micros`."""
    return (timestamp - EPOCH) // _MICROSECOND


def add_elapsed_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration. Spark's day intervals follow wall-clock time across DST changes."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration // _MICROSECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from `start` to `end`, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000)


def whole_seconds(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(timestamp))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _HOUR_SECONDS) * _HOUR_SECONDS
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * _DAY_SECONDS)


def format_instant(timestamp: ColumnOrName) -> Column:
    """ISO-8601 text in UTC and whole seconds, like `2025-09-01T06:00:00+00:00`."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(_DAY_SECONDS))
    timestamp_ntz = utc_day(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        secs=second_of_day
    )
    return F.concat(
        F.translate(timestamp_ntz.cast("string"), " ", "T"), F.lit("+00:00")
    )


def parse_instant(text: ColumnOrName, pattern: str = ISO_INSTANT) -> Column:
    """Parse `text` as a timestamp; null unless it matches `pattern` and is a valid time.

    A plain Spark cast would also accept bare dates, padding and timestamps without a time zone.
    """
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return F.when(
        to_column(text).rlike(rf"\A{pattern}\z"), with_seconds.try_cast("timestamp")
    )

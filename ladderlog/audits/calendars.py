"""Audits of the service's calendar revisions and the impact each version would have on the log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlog.functions.times import utc_day
from ladderlog.operators.calendar import Calendar
from ladderlog.operators.columns import filter_not_null
from ladderlog.sources.league_documents import filter_valid_documents
from ladderlog.workspace import materialize


def calendar_revisions(validated_docs: DataFrame) -> DataFrame:
    """Return deadlines that were added, removed or moved between consecutive valid calendars."""
    calendars = filter_valid_documents(validated_docs)
    # An unpartitioned window is safe here: all leagues share one calendar with few versions.
    previous_id = F.lag("calendar_id").over(Window.orderBy("fetched_at", "calendar_id"))
    version_pairs = filter_not_null(
        calendars.select("calendar_id", "fetched_at", previous_id.alias("previous_id"))
    )

    def join_deadlines(version_col: str, deadline_col: str) -> DataFrame:
        events = calendars.select("calendar_id", F.inline("events"))
        return version_pairs.join(
            events.toDF(version_col, "gameweek_no", deadline_col), version_col
        )

    old = F.col("old_deadline")
    new = F.col("new_deadline")
    change = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("moved")
    )
    return (
        join_deadlines("previous_id", "old_deadline")
        .join(
            join_deadlines("calendar_id", "new_deadline"),
            [*version_pairs.columns, "gameweek_no"],
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "calendar_id", "gameweek_no", "fetched_at", change.alias("change"), old, new
        )
    )


def calendar_impact(
    log: DataFrame, calendar: Calendar, validated_docs: DataFrame
) -> DataFrame:
    """Count the log rows each valid calendar would keep, reassign, lose or gain versus `calendar`.

    With the log sorted by time, a gameweek is a range of row numbers, and two calendars agree where
    their ranges for the same gameweek overlap. This avoids recounting the log for each calendar.
    """
    fetched_deadlines = filter_valid_documents(validated_docs).select(
        "calendar_id", F.inline("events")
    )
    # A null `calendar_id` identifies the current calendar.
    deadlines = fetched_deadlines.unionByName(
        calendar.to_frame(log.sparkSession), allowMissingColumns=True
    )
    log_row_count = log.count()
    ranges = materialize(_compute_gameweek_row_ranges(log, log_row_count, deadlines))

    current_ranges = ranges.filter(F.isnull("calendar_id")).select(
        "gameweek_no",
        F.col("start").alias("current_start"),
        F.col("end").alias("current_end"),
    )
    overlap = F.least("end", "current_end") - F.greatest("start", "current_start")
    matching_count = F.when(
        F.isnotnull("current_start") & (overlap > 0), overlap
    ).otherwise(0)
    calendar_counts = (
        ranges.filter(F.isnotnull("calendar_id"))
        .join(current_ranges, "gameweek_no", "left")
        .groupBy("calendar_id")
        .agg(F.sum(matching_count).alias("agreed"), F.min("start").alias("preseason"))
        .withColumn(
            "current_preseason", current_ranges.select(F.min("current_start")).scalar()
        )
    )
    rows_in_neither = F.least("preseason", "current_preseason")
    rows_in_both = log_row_count - F.greatest("preseason", "current_preseason")
    return calendar_counts.select(
        "calendar_id",
        (rows_in_neither + F.col("agreed")).alias("same_rows"),
        (rows_in_both - F.col("agreed")).alias("moved_rows"),
        (F.col("preseason") - rows_in_neither).alias("lost_rows"),
        (F.col("current_preseason") - rows_in_neither).alias("gained_rows"),
    )


def _compute_gameweek_row_ranges(
    log: DataFrame, log_row_count: int, deadlines: DataFrame
) -> DataFrame:
    """Return `start` and `end` row offsets in the time-ordered log per calendar and gameweek."""
    deadline_window = Window.partitionBy("calendar_id").orderBy(
        "deadline_time", "gameweek_no"
    )
    return deadlines.join(
        _count_rows_before_deadlines(log, deadlines), "deadline_time"
    ).select(
        "calendar_id",
        "gameweek_no",
        F.col("rows_before").alias("start"),
        F.lead("rows_before", default=log_row_count).over(deadline_window).alias("end"),
    )


def _count_rows_before_deadlines(log: DataFrame, deadlines: DataFrame) -> DataFrame:
    """Count the log rows strictly before each distinct `deadline_time`.

    Polls are bucketed by day and by the next deadline on that day, if any, so the running sum only
    processes a few rows per day.
    """
    distinct_deadlines = deadlines.select(
        utc_day("deadline_time").alias("day"), "deadline_time"
    ).distinct()
    deadlines_by_day = distinct_deadlines.groupBy("day").agg(
        F.collect_list("deadline_time").alias("deadlines")
    )
    poll_counts = (
        log.groupBy("updated_at").count().withColumn("day", utc_day("updated_at"))
    )
    next_deadline = F.array_min(
        F.filter("deadlines", lambda ts: ts > F.col("updated_at"))
    )
    buckets = (
        poll_counts.join(deadlines_by_day, "day", "left")
        .select("day", next_deadline.alias("deadline_time"), "count")
        .unionByName(distinct_deadlines.withColumn("count", F.lit(0)))
        .groupBy("day", "deadline_time")
        .agg(F.sum("count").alias("count"))
    )
    running_window = Window.orderBy("day", F.asc_nulls_last("deadline_time"))
    return buckets.select(
        "deadline_time", F.sum("count").over(running_window).alias("rows_before")
    )

"""Reconcile the gameweek table with corrected deadlines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.operators.calendar import Calendar
from ladderlog.operators.changes import UNCHANGED, compare_tables
from ladderlog.operators.gameweeks import build_gameweek_table
from ladderlog.operators.log import filter_by_time_ranges
from ladderlog.schemas import TEAM_GAMEWEEK_KEY
from ladderlog.sources.store import Store
from ladderlog.workspace import materialize


def change_calendar(store: Store, log: DataFrame, calendar: Calendar) -> DataFrame:
    """Switch the store to `calendar` and return the rows inserted, updated and deleted.

    Only gameweeks whose time range changed are recomputed, and only those that differ are rewritten.
    """
    table = store.gameweeks
    table.recover()
    store.deadlines.recover()
    changed_gameweeks = calendar.changed_gameweeks(store.calendar())
    time_ranges = [
        span
        for gameweek_no, span in calendar.spans.items()
        if gameweek_no in changed_gameweeks
    ]

    recomputed = build_gameweek_table(filter_by_time_ranges(log, time_ranges), calendar)
    diff = materialize(
        compare_tables(table.read(changed_gameweeks), recomputed, TEAM_GAMEWEEK_KEY)
    )
    changes = diff.filter(F.col("change") != UNCHANGED)

    affected_partitions = table.partitions_of(changes)
    replacement_rows = diff.filter(
        F.col("gameweek_no").isin(affected_partitions) & F.col("new").isNotNull()
    )
    table.rewrite(
        replacement_rows.select(*TEAM_GAMEWEEK_KEY, "new.*"), affected_partitions
    )
    store.deadlines.rewrite(calendar.to_frame(store.spark))

    return changes.select(
        *TEAM_GAMEWEEK_KEY,
        "change",
        F.col("old.updated_at").alias("old_updated_at"),
        F.col("new.updated_at").alias("new_updated_at"),
        F.col("old.total").alias("old_total"),
        F.col("new.total").alias("new_total"),
    )

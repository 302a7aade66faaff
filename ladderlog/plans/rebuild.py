"""Fully rebuild the gameweek table. This is the reference result for every incremental job."""

from pyspark.sql import DataFrame

from ladderlog.operators.calendar import Calendar
from ladderlog.operators.gameweeks import build_gameweek_table
from ladderlog.sources.store import Store


def rebuild_gameweeks(store: Store, log: DataFrame, calendar: Calendar) -> None:
    """Overwrite the gameweek table, and record its calendar and last append id for later jobs.

    If the store has a log, `log` must contain all of it. A `Calendar` cannot be empty, so a missing
    calendar fails before anything is written.
    """
    append_id = store.last_append()
    store.gameweeks.replace(
        build_gameweek_table(log, calendar, clustered=True), clustered=True
    )
    store.deadlines.replace(calendar.to_frame(store.spark))
    store.record_merged(append_id)

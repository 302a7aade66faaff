"""Poller monitoring based on the fetch metadata of landed documents."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.times import add_elapsed_time, utc_day, utc_hour
from ladderlog.operators.columns import filter_not_null
from ladderlog.operators.ordering import with_preceding_aggregates
from ladderlog.operators.skew import lowest
from ladderlog.schemas import LEAGUE_KEY
from ladderlog.sources.store import Store
from ladderlog.sources.table import TableLayout
from ladderlog.streaming.batches import StreamingJob

_FETCH_COLUMNS = ["fetch_id", "league_id", "fetched_at", "http_status"]
_FETCH_SCHEMA = (
    "fetch_id bigint, league_id bigint, fetched_at timestamp, http_status int"
)


def _fetch_date_layout(
    name: str, schema: str, day_of: str = "fetched_at"
) -> TableLayout:
    return TableLayout(name, schema, partition="fetch_date", day_of=day_of)


TIMELY_FETCHES = _fetch_date_layout("timely_fetches", _FETCH_SCHEMA)
LATE_FETCHES = _fetch_date_layout(
    "late_fetches", f"{_FETCH_SCHEMA}, landed_at timestamp"
)
FETCH_HEALTH = _fetch_date_layout(
    "fetch_health",
    "hour_start timestamp, fetches bigint, timeouts bigint, http_errors bigint, "
    "failed_leagues bigint",
    day_of="hour_start",
)
ALL_FETCHES = _fetch_date_layout("all_fetches", _FETCH_SCHEMA)
FETCH_RECOVERY = _fetch_date_layout(
    "fetch_recovery", f"{_FETCH_SCHEMA}, retry_fetch_id bigint, recovered_at timestamp"
)

RETRY_WINDOW = timedelta(hours=1)


def track_fetch_health(
    documents: DataFrame, store: Store, max_delay: timedelta = timedelta(hours=24)
) -> StreamingJob:
    """Maintain hourly request and failure counts, routing late fetches to a separate table.

    Lateness is evaluated per fetch, so the counts do not depend on batch boundaries.
    """
    timely_table = store.table(TIMELY_FETCHES)

    def process_batch(batch_df: DataFrame) -> None:
        is_late = F.col("landed_at") > add_elapsed_time("fetched_at", max_delay)
        store.table(LATE_FETCHES).append_unseen(batch_df.filter(is_late))
        affected_dates = timely_table.append_unseen(batch_df.filter(~is_late))
        store.table(FETCH_HEALTH).replace(
            aggregate_hourly_health(timely_table.read(affected_dates)), affected_dates
        )

    return StreamingJob(
        "fetch_health", store, _select_fetch_metadata(documents), process_batch
    )


def aggregate_hourly_health(fetches_df: DataFrame) -> DataFrame:
    """Count fetches, timeouts, HTTP errors and distinct leagues with a failure per UTC hour."""
    status = F.col("http_status")
    failed_league = F.when(~status.eqNullSafe(200), F.col("league_id"))
    return fetches_df.groupBy(utc_hour("fetched_at").alias("hour_start")).agg(
        F.count("*").alias("fetches"),
        F.count_if(status.isNull()).alias("timeouts"),
        F.count_if(status != 200).alias("http_errors"),
        F.count_distinct(failed_league).alias("failed_leagues"),
    )


def track_fetch_recovery(documents: DataFrame, store: Store) -> StreamingJob:
    """Track each failed fetch and its successful retry, if any, regardless of arrival order.

    A stream-stream outer join would need a watermark and would never emit the latest failures.
    """
    fetches_table = store.table(ALL_FETCHES)
    one_day = timedelta(days=1)

    def process_batch(batch_df: DataFrame) -> None:
        batch_dates = fetches_table.append_unseen(batch_df)
        # Include adjacent dates, since a failure and its retry can span midnight.
        affected_dates = {*batch_dates, *(day - one_day for day in batch_dates)}
        fetches_df = fetches_table.read(
            {*affected_dates, *(day + one_day for day in affected_dates)}
        )
        failures_df = match_retries(fetches_df).filter(
            utc_day("fetched_at").isin(affected_dates)
        )
        store.table(FETCH_RECOVERY).replace(failures_df, affected_dates)

    return StreamingJob(
        "fetch_recovery", store, _select_fetch_metadata(documents), process_batch
    )


def match_retries(fetches_df: DataFrame) -> DataFrame:
    """Return each failed fetch with its league's next success within `RETRY_WINDOW`, if any."""
    is_success = F.col("http_status").eqNullSafe(200)
    successful_fetch = F.when(is_success, F.struct("fetched_at", "fetch_id"))
    # Sort newest first, with failures first on ties so that only strictly later successes match.
    order_by = [F.desc("fetched_at"), is_success]
    matched_df = with_preceding_aggregates(
        fetches_df, LEAGUE_KEY, order_by, retry=lowest(successful_fetch)
    )
    in_retry_window = F.col("retry.fetched_at") <= add_elapsed_time(
        "fetched_at", RETRY_WINDOW
    )
    return matched_df.filter(~is_success).select(
        *_FETCH_COLUMNS,
        F.when(in_retry_window, F.col("retry.fetch_id")).alias("retry_fetch_id"),
        F.when(in_retry_window, F.col("retry.fetched_at")).alias("recovered_at"),
    )


def _select_fetch_metadata(documents: DataFrame) -> DataFrame:
    return filter_not_null(documents, "fetch_id", "league_id", "fetched_at").select(
        *_FETCH_COLUMNS, "landed_at"
    )

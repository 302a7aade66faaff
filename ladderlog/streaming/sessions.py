"""Sessionization of each league's polls, so that outages appear as gaps between sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlog.functions.times import add_elapsed_time
from ladderlog.operators.ordering import first_per_group
from ladderlog.schemas import LEAGUE_KEY, SNAPSHOT_KEY
from ladderlog.sources.store import Store
from ladderlog.sources.table import TableLayout
from ladderlog.streaming.batches import StreamingJob
from ladderlog.streaming.state import KeyedState, read_matching_partitions, state_layout

MAX_SESSION_GAP = timedelta(days=8)

_SPAN_FIELDS = "first_poll timestamp, last_poll timestamp, polls bigint"

POLLS = TableLayout(
    "polls",
    "period bigint, league_id bigint, updated_at timestamp",
    partition="period",
    sort=tuple(LEAGUE_KEY),
)
POLLING_SESSIONS = state_layout(
    "session_lists",
    f"league_id bigint, sessions array<struct<{_SPAN_FIELDS}>>, "
    f"spans array<struct<period bigint, {_SPAN_FIELDS}>>",
)


def track_polling_sessions(log: DataFrame, store: Store) -> StreamingJob:
    """Maintain each league's sessions of polls at most `MAX_SESSION_GAP` apart.

    Time is divided into fixed periods of that length. A session cannot split within a period, so a
    league's polls aggregate to one span per period, stored alongside its sessions. A late poll can
    merge two sessions. Each batch recomputes only the affected leagues and periods, and writes only
    those leagues. A session window could count distinct polls only by holding all of a league's
    timestamps in one task.
    """
    polls_table = store.table(POLLS)
    session_state = KeyedState(store, POLLING_SESSIONS, LEAGUE_KEY)

    def process_batch(batch_df: DataFrame) -> None:
        keys_df = batch_df.select("period", *LEAGUE_KEY).distinct()
        existing_df = read_matching_partitions(polls_table, batch_df).join(
            keys_df, keys_df.columns, "left_semi"
        )
        polls_table.append(
            batch_df.distinct().join(existing_df, batch_df.columns, "left_anti")
        )
        updated_spans_df = _aggregate_spans(
            existing_df.unionByName(batch_df).distinct()
        )
        session_state.update(
            batch_df,
            lambda state_df: _sessionize_spans(
                _merge_spans(state_df, updated_spans_df)
            ),
        )

    period = F.floor(F.unix_seconds("updated_at") / MAX_SESSION_GAP.total_seconds())
    return StreamingJob(
        "session_lists",
        store,
        log.select(period.alias("period"), *SNAPSHOT_KEY),
        process_batch,
    )


def read_polling_sessions(store: Store) -> DataFrame:
    """Read the sessions maintained by `track_polling_sessions`."""
    return (
        KeyedState(store, POLLING_SESSIONS, LEAGUE_KEY)
        .read()
        .select(*LEAGUE_KEY, F.inline("sessions"))
    )


def _aggregate_spans(polls_df: DataFrame) -> DataFrame:
    return polls_df.groupBy("period", *LEAGUE_KEY).agg(
        F.min("updated_at").alias("first_poll"),
        F.max("updated_at").alias("last_poll"),
        F.count("*").alias("polls"),
    )


def _merge_spans(state_df: DataFrame, updated_spans_df: DataFrame) -> DataFrame:
    """Keep the latest span per league and period. Polls are append-only, so it has the most."""
    spans_df = (
        state_df.select(*LEAGUE_KEY, F.inline("spans"))
        .unionByName(updated_spans_df)
        .repartition(*LEAGUE_KEY)
    )
    return first_per_group(spans_df, [*LEAGUE_KEY, "period"], [F.desc("polls")])


def _sessionize_spans(spans_df: DataFrame) -> DataFrame:
    """Return one row per league, with at most one span and one session per period (46 a year)."""
    window = Window.partitionBy(*LEAGUE_KEY).orderBy("period")
    is_new_session = F.col("first_poll") > add_elapsed_time(
        F.lag("last_poll").over(window), MAX_SESSION_GAP
    )
    return (
        spans_df.withColumn("after_break", is_new_session)
        .withColumn("session", F.count_if("after_break").over(window))
        .groupBy(*LEAGUE_KEY, "session")
        .agg(
            F.min("first_poll").alias("first_poll"),
            F.max("last_poll").alias("last_poll"),
            F.sum("polls").alias("polls"),
            F.collect_list(
                F.struct("period", "first_poll", "last_poll", "polls")
            ).alias("spans"),
        )
        .groupBy(*LEAGUE_KEY)
        .agg(
            F.collect_list(F.struct("first_poll", "last_poll", "polls")).alias(
                "sessions"
            ),
            F.flatten(F.collect_list("spans")).alias("spans"),
        )
    )

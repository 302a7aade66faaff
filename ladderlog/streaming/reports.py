"""Streaming reports over the log that pre-aggregate before every shuffle."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.labels import GREEN, RED, rank_progress
from ladderlog.functions.times import seconds_between
from ladderlog.operators.calendar import Calendar
from ladderlog.operators.gameweeks import assign_team_gameweeks
from ladderlog.operators.ties import standing_sort_key
from ladderlog.reports.dashboard import last_update, with_progress_points
from ladderlog.schemas import NAME_COLUMNS, TEAM_KEY, TEAM_GAMEWEEK_KEY, typed
from ladderlog.sources.store import Store
from ladderlog.sources.table import TableLayout
from ladderlog.streaming.batches import StreamingJob
from ladderlog.streaming.state import KeyedState, state_layout

_SUMMARY_COLUMNS = [
    *TEAM_KEY,
    "gameweeks",
    "total_green",
    "total_red",
    "progress_points",
]

# A poll's `standing_sort_key` and rank movement. The poll with the highest key takes precedence.
_SORT_KEY_FIELDS = typed(
    ["total", "event_total", "last_rank", "rank", "rank_sort"], "bigint"
)
_MOVE_TYPE = (
    f"struct<key struct<updated_at timestamp, {_SORT_KEY_FIELDS}>, progress string>"
)

TEAM_SUMMARY = state_layout(
    "live_team_moves",
    f"{typed(_SUMMARY_COLUMNS, 'bigint')}, moves map<bigint, {_MOVE_TYPE}>",
)
FRESHNESS = TableLayout(
    "live_freshness",
    "league_id bigint, last_update timestamp, silent_seconds bigint, stale boolean",
)


def track_team_summary(
    log: DataFrame, store: Store, calendar: Calendar
) -> StreamingJob:
    """Maintain each team's progress counts, revising them when a newer poll supersedes a rank move.

    The table is the only state: it stores each team's latest move per gameweek with the counts.
    Each batch upserts only the teams it contains and is idempotent.
    """
    summary_state = KeyedState(store, TEAM_SUMMARY, TEAM_KEY)

    def process_batch(batch_df: DataFrame) -> None:
        summary_state.update(
            batch_df, lambda state_df: _count_moves(_merge_moves(state_df, batch_df))
        )

    return StreamingJob(
        "team_moves",
        store,
        assign_team_gameweeks(log.drop(*NAME_COLUMNS), calendar),
        process_batch,
    )


def _merge_moves(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    move = F.struct(
        standing_sort_key(batch_df).alias("key"), rank_progress().alias("progress")
    )
    latest_df = batch_df.groupBy(*TEAM_GAMEWEEK_KEY).agg(F.max(move).alias("move"))
    moves_by_gameweek = F.map_from_entries(
        F.collect_list(F.struct("gameweek_no", "move"))
    )
    changes_df = latest_df.groupBy(*TEAM_KEY).agg(moves_by_gameweek.alias("changes"))
    merged_moves = F.map_zip_with(
        "moves", "changes", lambda _, old, new: F.greatest(old, new)
    )
    moves = F.coalesce(merged_moves, "changes", "moves").alias("moves")
    return changes_df.join(state_df, TEAM_KEY, "left").select(*TEAM_KEY, moves)


def _count_moves(teams_df: DataFrame) -> DataFrame:
    moves = F.map_values("moves")["progress"]
    counts = {
        "gameweeks": F.array_size(moves),
        "total_green": F.array_size(F.filter(moves, lambda move: move == GREEN)),
        "total_red": F.array_size(F.filter(moves, lambda move: move == RED)),
    }
    return with_progress_points(teams_df.withColumns(counts))


def read_team_summary(store: Store) -> DataFrame:
    """Read the counts maintained by `track_team_summary`."""
    return KeyedState(store, TEAM_SUMMARY, TEAM_KEY).read().select(*_SUMMARY_COLUMNS)


def track_freshness(
    log: DataFrame, store: Store, stale_after: timedelta = timedelta(days=14)
) -> StreamingJob:
    """Track each league's latest poll time and flag stale leagues.

    Staleness is relative to the stream's latest poll, so any batch can change every row.
    """

    def process_batch(leagues_df: DataFrame) -> None:
        lag_seconds = seconds_between(
            "last_update", leagues_df.select(F.max("last_update")).scalar()
        )
        is_stale = F.col("silent_seconds") > stale_after.total_seconds()
        report_df = leagues_df.withColumn("silent_seconds", lag_seconds).withColumn(
            "stale", is_stale
        )
        store.table(FRESHNESS).replace(report_df)

    return StreamingJob("freshness", store, last_update(log), process_batch, "complete")

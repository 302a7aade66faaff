"""Log retention and compaction: expire old snapshots, or store only changes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.times import add_elapsed_time
from ladderlog.operators.calendar import Calendar
from ladderlog.operators.gameweeks import get_latest_updates, assign_team_gameweeks
from ladderlog.operators.log import compact
from ladderlog.operators.skew import salted_join
from ladderlog.schemas import LEAGUE_KEY, METRIC_COLUMNS, SNAPSHOT_KEY, TEAM_KEY, typed
from ladderlog.sources.store import Store
from ladderlog.sources.table import TableLayout
from ladderlog.workspace import materialize

DEFAULT_RETENTION = timedelta(days=90)

COMPACTED_LOG = TableLayout(
    "compacted_log",
    f"{typed(TEAM_KEY, 'bigint')}, first_seen timestamp, last_seen timestamp, "
    f"{typed(['polls', *METRIC_COLUMNS], 'bigint')}",
)


def expire_snapshots(
    store: Store, calendar: Calendar, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Delete old snapshots that no gameweek row depends on, and return retention stats per league.

    Age is measured from the log's latest poll, not wall-clock time. Snapshots are retained or
    deleted whole, since `best_gw` depends on all their rows, so a rebuild yields the same table.
    """
    log = store.log
    log.recover()
    snapshots = materialize(_with_expired_flag(log.read(), calendar, retention))
    expired_keys = snapshots.filter("expired").select(*SNAPSHOT_KEY)

    affected_partitions = log.partitions_of(expired_keys)
    log.rewrite(
        salted_join(
            log.read(affected_partitions), expired_keys, SNAPSHOT_KEY, "left_anti"
        ),
        affected_partitions,
    )

    stats_before = snapshots.groupBy(*LEAGUE_KEY).agg(
        F.sum("rows").alias("rows_before")
    )
    stats_after = (
        _count_snapshot_rows(log.read())
        .groupBy(*LEAGUE_KEY)
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("snapshots"),
            F.min("updated_at").alias("oldest_kept"),
        )
    )
    return stats_before.join(stats_after, LEAGUE_KEY, "left").select(
        *LEAGUE_KEY,
        F.zeroifnull("rows").alias("kept_rows"),
        (F.col("rows_before") - F.zeroifnull("rows")).alias("deleted_rows"),
        F.zeroifnull("snapshots").alias("kept_snapshots"),
        "oldest_kept",
    )


def _count_snapshot_rows(log: DataFrame) -> DataFrame:
    return log.groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("rows"))


def _with_expired_flag(
    log: DataFrame, calendar: Calendar, retention: timedelta
) -> DataFrame:
    latest_updates = get_latest_updates(assign_team_gameweeks(log, calendar))
    referenced = latest_updates.select(
        *SNAPSHOT_KEY, F.lit(True).alias("needed")
    ).distinct()
    cutoff = log.select(add_elapsed_time(F.max("updated_at"), -retention)).scalar()
    is_expired = F.isnull("needed") & (F.col("updated_at") < cutoff)
    return (
        _count_snapshot_rows(log)
        .join(referenced, SNAPSHOT_KEY, "left")
        .withColumn("expired", is_expired)
    )


def store_compacted_log(store: Store, log: DataFrame) -> DataFrame:
    """Write one row per run of unchanged metrics to a separate table and return its contents."""
    table = store.table(COMPACTED_LOG)
    table.replace(compact(log))
    return table.read()

"""Post-load audits of a store's tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.times import utc_day
from ladderlog.operators.changes import UNCHANGED, compare_tables
from ladderlog.operators.gameweeks import build_gameweek_table
from ladderlog.operators.log import DEFAULT_CUTOFF
from ladderlog.schemas import LEAGUE_KEY, SNAPSHOT_KEY, TEAM_GAMEWEEK_KEY
from ladderlog.sources.store import Store


def load_status(store: Store, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Return each league's last poll time and row counts: log, at or before cutoff, gameweek."""
    log_stats = (
        store.log.read()
        .groupBy(*LEAGUE_KEY)
        .agg(
            F.count("*").alias("log_rows"),
            F.count_if(F.col("updated_at") <= cutoff).alias("early_rows"),
            F.max("updated_at").alias("last_update"),
        )
    )
    gameweek_counts = (
        store.gameweeks.read()
        .groupBy(*LEAGUE_KEY)
        .agg(F.count("*").alias("gameweek_rows"))
    )
    return log_stats.join(gameweek_counts, LEAGUE_KEY, "left").fillna(
        0, ["gameweek_rows"]
    )


def table_drift(store: Store) -> DataFrame:
    """Return the gameweek rows a rebuild would insert, update or delete; empty if in sync."""
    rebuilt = build_gameweek_table(store.log.read(), store.calendar())
    diff = compare_tables(store.gameweeks.read(), rebuilt, TEAM_GAMEWEEK_KEY)
    return diff.filter(F.col("change") != UNCHANGED)


def daily_volume(stored_log: DataFrame) -> DataFrame:
    """Return daily totals of log rows, leagues, snapshots, rows with a team name, and points."""
    snapshot_stats = stored_log.groupBy("snapshot_date", *SNAPSHOT_KEY).agg(
        F.count("*").alias("rows"),
        F.count("entry_name").alias("named_rows"),
        F.sum("event_total").alias("points"),
    )
    return snapshot_stats.groupBy("snapshot_date").agg(
        F.sum("rows").alias("log_rows"),
        F.count_distinct("league_id").alias("leagues"),
        F.count("*").alias("snapshots"),
        F.sum("named_rows").alias("named_rows"),
        F.zeroifnull(F.sum("points")).alias("event_points"),
    )


def daily_files(stored_log: DataFrame, previous_file_counts: DataFrame) -> DataFrame:
    """Summarize each date partition of the log, with its previous and current file counts."""
    log_with_files = stored_log.withColumn("file", F.input_file_name())
    daily_stats = log_with_files.groupBy("snapshot_date").agg(
        F.count("*").alias("log_rows"),
        F.count_distinct(utc_day("loaded_at")).alias("load_days"),
        F.count_distinct("league_id").alias("leagues"),
        F.zeroifnull(F.sum("event_total")).alias("event_points"),
        F.count_distinct("file").alias("files_after"),
    )
    joined = daily_stats.join(previous_file_counts, "snapshot_date", "left")
    return joined.select(
        *daily_stats.drop("files_after").columns, "files_before", "files_after"
    )

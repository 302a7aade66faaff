"""Build log rows from league documents and manually entered backfill records."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.labels import best_flag, rank_progress
from ladderlog.functions.names import player_name
from ladderlog.functions.times import utc_midnight, whole_seconds
from ladderlog.operators.skew import max_aggregate, salted_join, with_group_aggregates
from ladderlog.schemas import (
    ENTRY_NAME_COLUMNS,
    FLAG_COLUMNS,
    METRIC_COLUMNS,
    SNAPSHOT_KEY,
    STANDING_COLUMNS,
    TEAM_KEY,
)

# Sentinel used in manually entered records for a team with no `last_rank` yet.
NO_LAST_RANK = -1

_MAX_ENTRIES_SCANNED = 24


def flatten_standings(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per delivery and `standings` element, with the fetch time and top score."""
    timestamped = documents.select(
        "fetch_id",
        "league_id",
        whole_seconds("fetched_at").alias("updated_at"),
        F.array_max("standings.event_total").alias("top_score"),
        "standings",
        *extra_cols,
    )
    return timestamped.select("*", F.inline("standings")).drop("standings")


def flatten_entries(documents: DataFrame) -> DataFrame:
    """Return one row per `league_entries` element, deduplicating redelivered fetches."""
    exploded = documents.select(
        "fetch_id",
        "league_id",
        "fetched_at",
        F.posexplode("league_entries").alias("at", "entry"),
    )
    fields = [F.col("entry")[name].alias(name) for name in ["id", *ENTRY_NAME_COLUMNS]]
    entries = exploded.select("fetch_id", "at", "league_id", "fetched_at", *fields)
    return entries.distinct().drop("at")


def join_entries(standings: DataFrame, entries: DataFrame, join_key: str) -> DataFrame:
    """Add team and manager names by joining on `join_key` and team id.

    A team without an entry gets null names, and a team with two entries gets two rows.
    """
    names = entries.select(
        join_key,
        F.col("id").alias("league_entry"),
        "entry_name",
        player_name().alias("player_name"),
    )
    return salted_join(standings, names, [join_key, "league_entry"], "left")


def with_flags(df: DataFrame) -> DataFrame:
    """Replace the snapshot's `top_score` with the `best_gw` flag, and add `progress`."""
    flags = {"best_gw": best_flag("top_score"), "progress": rank_progress()}
    return df.withColumns(flags).drop("top_score")


def flag_snapshots(df: DataFrame) -> DataFrame:
    """Add `best_gw` and `progress`. `df` must contain complete snapshots."""
    top_scores = df.groupBy(*SNAPSHOT_KEY).agg(F.max("event_total").alias("top_score"))
    return with_flags(salted_join(df, top_scores, SNAPSHOT_KEY, "left"))


def build_snapshot_rows(documents: DataFrame) -> DataFrame:
    """Build log rows with names, timestamps and flags from parsed league documents.

    Small documents look up names in their own `league_entries` array, avoiding a shuffle. That
    would be quadratic for an open league, so its two arrays are flattened and joined instead.
    """
    is_small = F.array_size("league_entries") <= _MAX_ENTRIES_SCANNED
    matching_entries = F.filter(
        "league_entries", lambda entry: entry["id"] == F.col("league_entry")
    )
    small_standings = (
        flatten_standings(documents.filter(is_small), "league_entries")
        .select("*", F.inline_outer(matching_entries))
        .withColumn("player_name", F.when(F.isnotnull("id"), player_name()))
    )
    large_documents = documents.filter(~is_small)
    large_standings = join_entries(
        flatten_standings(large_documents), flatten_entries(large_documents), "fetch_id"
    )
    enriched = large_standings.unionByName(
        small_standings.select(*large_standings.columns)
    )
    return with_flags(enriched).select("fetch_id", *STANDING_COLUMNS, *FLAG_COLUMNS)


def records_to_standings(
    records: DataFrame, last_rank_sentinel: int = NO_LAST_RANK
) -> DataFrame:
    """Convert backfill records to standings at midnight UTC, nulling the `last_rank` sentinel."""
    standings = records.select(
        *TEAM_KEY, *METRIC_COLUMNS, utc_midnight("as_of").alias("updated_at")
    )
    return standings.withColumn(
        "last_rank", F.nullif("last_rank", F.lit(last_rank_sentinel))
    )


def build_backfill_rows(records: DataFrame, rosters: DataFrame) -> DataFrame:
    """Build log rows from backfill records, looking up their missing names in the roster."""
    standings = records_to_standings(records)
    enriched = join_entries(standings, rosters, "league_id")
    with_top_score = with_group_aggregates(
        enriched, SNAPSHOT_KEY, source=standings, top_score=max_aggregate("event_total")
    )
    return with_flags(with_top_score).select(*STANDING_COLUMNS, *FLAG_COLUMNS)


def union_snapshots(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )

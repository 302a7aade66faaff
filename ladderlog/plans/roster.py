"""Maintain the roster table, which holds the current team and manager name for each team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.names import player_name
from ladderlog.operators.changes import INSERTED, UNCHANGED, UPDATED
from ladderlog.operators.columns import filter_not_null
from ladderlog.operators.ordering import first_per_group
from ladderlog.schemas import ENTRY_NAME_COLUMNS, LEAGUE_KEY, TEAM_KEY, typed
from ladderlog.sources.league_documents import ENTRIES_TYPE
from ladderlog.sources.store import Store
from ladderlog.sources.table import TableLayout

ROSTER = TableLayout(
    "roster",
    f"{typed(TEAM_KEY, 'bigint')}, {typed(ENTRY_NAME_COLUMNS, 'string')}, fetched_at timestamp, change string",
)
# The unmodified `league_entries` array from each league's latest document.
LISTED_ENTRIES = TableLayout(
    "listed_entries",
    f"league_id bigint, fetch_id bigint, fetched_at timestamp, league_entries {ENTRIES_TYPE}",
)


def update_roster_from_documents(store: Store, documents: DataFrame) -> DataFrame:
    """Store the entries from each league's latest valid document and return one row per entry."""
    table = store.table(LISTED_ENTRIES)
    table.recover()
    combined_df = table.read().union(documents.select(*table.schema.names))
    table.rewrite(
        first_per_group(
            combined_df, LEAGUE_KEY, [F.desc("fetched_at"), F.desc("fetch_id")]
        )
    )
    return table.read().select(*LEAGUE_KEY, F.inline("league_entries"))


def upsert_roster(store: Store, entries: DataFrame) -> None:
    """Upsert entries from a roster fetch or from league documents into the roster table.

    A stored entry is replaced in full, and only by one with a later `fetched_at`, so late-arriving
    and duplicate deliveries do not change any names. Rows are never deleted.
    """
    table = store.table(ROSTER)
    table.recover()
    teams_df = filter_not_null(entries, "id").withColumnRenamed("id", "league_entry")
    latest_df = first_per_group(
        teams_df,
        TEAM_KEY,
        [
            F.desc("fetched_at"),
            *(F.asc_nulls_last(name) for name in ENTRY_NAME_COLUMNS),
        ],
    )

    entry = F.struct(*ENTRY_NAME_COLUMNS, "fetched_at")
    stored_df = table.read().select(*TEAM_KEY, entry.alias("stored"))
    joined_df = stored_df.join(
        latest_df.select(*TEAM_KEY, entry.alias("offered")), TEAM_KEY, "full"
    )
    change_type = (
        F.when(F.isnull("stored"), INSERTED)
        .when(F.col("offered.fetched_at") > F.col("stored.fetched_at"), UPDATED)
        .otherwise(UNCHANGED)
    )
    merged_entry = F.when(change_type == UNCHANGED, F.col("stored")).otherwise(
        F.col("offered")
    )
    merged_df = joined_df.withColumns({"winner": merged_entry, "change": change_type})
    table.rewrite(merged_df.select(*TEAM_KEY, "winner.*", "change"))


def read_roster(store: Store) -> DataFrame:
    """Return one row per team, with the `change` recorded by the last upsert."""
    manager_name = player_name().alias("player_name")
    return (
        store.table(ROSTER)
        .read()
        .select(*TEAM_KEY, "entry_name", manager_name, "fetched_at", "change")
    )

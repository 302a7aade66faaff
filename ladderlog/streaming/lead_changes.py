"""Alerts for changes of league leader."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.operators.columns import filter_not_null
from ladderlog.operators.ordering import first_per_group, with_preceding_aggregates
from ladderlog.operators.skew import max_aggregate
from ladderlog.schemas import LEAGUE_KEY, SNAPSHOT_KEY, TEAM_KEY, typed
from ladderlog.sources.store import Store
from ladderlog.sources.table import TableLayout
from ladderlog.streaming.batches import StreamingJob
from ladderlog.streaming.state import KeyedState, state_layout
from ladderlog.workspace import materialize

LEAD_CHANGES = TableLayout(
    "lead_changes",
    "league_id bigint, updated_at timestamp, old_leader bigint, new_leader bigint, total bigint",
    partition="snapshot_date",
    day_of="updated_at",
)
# The leader's row from each league's latest accepted delivery.
LEADERS = state_layout(
    "league_leaders", f"{typed([*TEAM_KEY, 'total'], 'bigint')}, updated_at timestamp"
)

_DELIVERY_KEY = [*SNAPSHOT_KEY, "loaded_at"]


def alert_lead_changes(log: DataFrame, store: Store) -> StreamingJob:
    """Append an alert when a league's newest snapshot so far shows a different points leader.

    Batches must arrive in `loaded_at` order and must not split a load. Late and replayed snapshots
    trigger no alerts, and alerts are never retracted. A batch writes only the leagues it contains.
    """
    alerts_table = store.table(LEAD_CHANGES)
    leader_state = KeyedState(store, LEADERS, LEAGUE_KEY)

    def alert_and_merge_leaders(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        batch_leaders_df = first_per_group(
            batch_df, _DELIVERY_KEY, [F.desc("total"), "league_entry"]
        )
        leaders_df = materialize(
            batch_leaders_df.unionByName(state_df, allowMissingColumns=True)
        )
        # Write alerts first: once the state is updated, a replayed batch detects no change.
        alerts_table.append_unseen(materialize(lead_changes(leaders_df)))
        return first_per_group(
            leaders_df, LEAGUE_KEY, [F.desc("updated_at"), "loaded_at"]
        )

    def process_batch(batch_df: DataFrame) -> None:
        leader_state.update(
            batch_df, lambda state_df: alert_and_merge_leaders(state_df, batch_df)
        )

    standings_df = filter_not_null(log.select(*_DELIVERY_KEY, "league_entry", "total"))
    return StreamingJob("league_leaders", store, standings_df, process_batch)


def lead_changes(leaders_df: DataFrame) -> DataFrame:
    """Detect lead changes, given the leader's row from each snapshot delivery.

    A row with a null `loaded_at` is the stored leader and sorts before all others.
    """
    # The last accepted of the preceding rows is the earliest delivery of the latest snapshot.
    tiebreaker = F.struct(F.isnull("loaded_at"), -F.unix_micros("loaded_at"))
    last_accepted = max_aggregate(F.struct("updated_at", tiebreaker, "league_entry"))
    with_previous_df = with_preceding_aggregates(
        leaders_df, LEAGUE_KEY, ["loaded_at", "updated_at"], last=last_accepted
    )
    is_accepted = F.col("updated_at") > F.col("last.updated_at")
    is_new_leader = F.col("league_entry") != F.col("last.league_entry")
    return with_previous_df.filter(is_accepted & is_new_leader).select(
        *SNAPSHOT_KEY,
        F.col("last.league_entry").alias("old_leader"),
        F.col("league_entry").alias("new_leader"),
        "total",
    )

"""The daily load: backfill missing history, append landed snapshots, rebuild the gameweek table."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame

from ladderlog import schemas
from ladderlog.operators.log import DEFAULT_CUTOFF, find_leagues_with_history
from ladderlog.operators.skew import salted_join
from ladderlog.operators.snapshots import (
    build_backfill_rows,
    build_snapshot_rows,
    union_snapshots,
)
from ladderlog.plans.rebuild import rebuild_gameweeks
from ladderlog.plans.roster import update_roster_from_documents
from ladderlog.sources.calendar_documents import read_landed_calendar
from ladderlog.sources.dataset import Dataset
from ladderlog.sources.landing import write_to_landing, read_landed
from ladderlog.sources.league_documents import (
    validate_and_quarantine_documents,
    filter_valid_documents,
)
from ladderlog.sources.store import Store
from ladderlog.sources.table import TableLayout
from ladderlog.workspace import materialize, new_scratch_path

# Leagues with a backfill in progress. If the append is interrupted, the partial write must not be
# mistaken for complete history, so the next load backfills these leagues again.
PENDING_BACKFILLS = TableLayout("pending_backfills", "league_id bigint")


@dataclass(frozen=True)
class LoadInputs:
    """Input paths for a load: two JSON landing directories and one or two Parquet tables."""

    league_documents: str
    calendar_documents: str
    backfill_records: str
    rosters: str | None = None

    @classmethod
    def landed_from(cls, dataset: Dataset) -> Self:
        """Build load inputs from a dataset, landing its documents in a new shared directory."""
        landing_dir = new_scratch_path(dataset.spark, "landing")
        leagues_dir = f"{landing_dir}/leagues"
        calendars_dir = f"{landing_dir}/calendars"
        write_to_landing(dataset.league_documents, leagues_dir)
        write_to_landing(dataset.calendar_documents, calendars_dir)
        return cls(
            leagues_dir,
            calendars_dir,
            dataset.path("backfill_records"),
            dataset.path("league_rosters"),
        )


def run_daily_load(
    inputs: LoadInputs, store: Store, cutoff: datetime = DEFAULT_CUTOFF
) -> None:
    """Run one load. A rerun appends duplicate log rows but produces the same gameweek table.

    Without a valid calendar, the snapshots are still logged, the gameweek table is left unchanged,
    and `CalendarError` is raised.
    """
    append_new_rows(inputs, store, cutoff)
    calendar = read_landed_calendar(inputs.calendar_documents, store)
    rebuild_gameweeks(store, store.log.read(), calendar)


def append_new_rows(
    inputs: LoadInputs, store: Store, cutoff: datetime = DEFAULT_CUTOFF
) -> None:
    """Append landed snapshots to the log, and backfill leagues that have no rows by the cutoff."""
    reader = store.spark.read
    raw_documents = read_landed(
        reader, inputs.league_documents, schemas.LEAGUE_DOCUMENT_SCHEMA
    )
    documents = filter_valid_documents(
        validate_and_quarantine_documents(raw_documents, store)
    )
    records = _read(store, inputs.backfill_records, schemas.BACKFILL_SCHEMA)
    rosters = (
        _read(store, inputs.rosters, schemas.ROSTER_SCHEMA) if inputs.rosters else None
    )
    with backfill(store, records, documents, rosters, cutoff) as backfill_rows:
        store.append_to_log(
            union_snapshots(backfill_rows, build_snapshot_rows(documents))
        )


@contextmanager
def backfill(
    store: Store,
    records: DataFrame,
    documents: DataFrame,
    rosters: DataFrame | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> Iterator[DataFrame]:
    """Yield the backfill rows missing from the log. Append them before the context exits.

    Without `rosters`, names come from the latest valid document that the store has ingested.
    Leagues with no such document are deferred to a later load.
    """
    pending = store.table(PENDING_BACKFILLS)
    store.log.recover()
    leagues_with_history = find_leagues_with_history(store.log.read(), cutoff)
    complete_leagues = leagues_with_history.join(
        pending.read(), schemas.LEAGUE_KEY, "left_anti"
    )
    if rosters is None:
        rosters = update_roster_from_documents(store, documents)
        eligible_leagues = rosters.select(*schemas.LEAGUE_KEY).subtract(
            complete_leagues
        )
        missing_records = materialize(
            salted_join(records, eligible_leagues, schemas.LEAGUE_KEY, "left_semi")
        )
    else:
        missing_records = materialize(
            salted_join(records, complete_leagues, schemas.LEAGUE_KEY, "left_anti")
        )

    pending.append(missing_records.select(*schemas.LEAGUE_KEY).distinct())
    yield build_backfill_rows(missing_records, rosters)
    pending.clear()


def _read(store: Store, path: str, schema: str) -> DataFrame:
    return store.spark.read.schema(schema).parquet(path)

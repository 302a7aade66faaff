"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from ladderlog.audits.store import table_drift
from ladderlog.catalog import get_all_queries
from ladderlog.operators.calendar import CalendarError
from ladderlog.operators.log import DEFAULT_CUTOFF
from ladderlog.plans.calendar_change import change_calendar
from ladderlog.plans.consolidate import consolidate_files
from ladderlog.plans.daily_load import LoadInputs, append_new_rows, run_daily_load
from ladderlog.plans.merge import merge_loaded_rows
from ladderlog.plans.rebuild import rebuild_gameweeks
from ladderlog.plans.refresh import refresh_from_high_water_marks
from ladderlog.plans.retention import DEFAULT_RETENTION, expire_snapshots
from ladderlog.plans.seasons import SeasonStores, get_season_calendars
from ladderlog.reports.publish import publish_reports
from ladderlog.schemas import CALENDAR_DOCUMENT_SCHEMA
from ladderlog.session import build_session
from ladderlog.sources.calendar_documents import (
    read_landed_calendar,
    validate_and_quarantine_calendars,
)
from ladderlog.sources.landing import read_landed
from ladderlog.sources.log_csv import write_log_csv
from ladderlog.sources.store import Store
from ladderlog.streaming import dedupe, fetches, ingest, lead_changes, reports, sessions
from ladderlog.streaming.batches import stream_documents, stream_log

_DOCUMENT_JOBS = {
    "snapshots": ingest.ingest_snapshots,
    "gameweeks": ingest.ingest_gameweeks,
    "fetch-health": fetches.track_fetch_health,
    "fetch-recovery": fetches.track_fetch_recovery,
}
_LOG_JOBS = {
    "team-summary": lambda log, store: reports.track_team_summary(
        log, store, store.calendar()
    ),
    "freshness": reports.track_freshness,
    "polling-sessions": sessions.track_polling_sessions,
    "dedupe": dedupe.dedupe_log,
    "lead-changes": lead_changes.alert_lead_changes,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _stream and args.job in _DOCUMENT_JOBS and not args.documents:
        parser.error(f"the {args.job} job needs --documents")
    if args.run is _query and args.label and args.name != "filter_gameweek":
        parser.error("only filter_gameweek takes --label")
    try:
        args.run(args)
    except CalendarError as error:
        raise SystemExit(f"ladderlog: {error}") from error


def _open_store(args: argparse.Namespace, may_be_new: bool = False) -> Store:
    """Open the store, exiting if it does not exist unless `may_be_new` is set.

    A missing store reads as empty, so a mistyped path could otherwise publish empty results.
    """
    store = Store(build_session(), args.store)
    if not (may_be_new or store.root.exists()):
        raise SystemExit(f"ladderlog: there is no store at {args.store}")
    return store


def _load(args: argparse.Namespace) -> None:
    """Backfill missing history, append the landed snapshots and rebuild the gameweek table."""
    inputs = LoadInputs(args.documents, args.calendars, args.backfill, args.rosters)
    job = append_new_rows if args.append_only else run_daily_load
    job(inputs, _open_store(args, may_be_new=True), args.cutoff)


def _rebuild(args: argparse.Namespace) -> None:
    """Rebuild the gameweek table from the full log using the latest calendar."""
    store = _open_store(args)
    rebuild_gameweeks(
        store, store.log.read(), read_landed_calendar(args.calendars, store)
    )


def _refresh(args: argparse.Namespace) -> None:
    """Incrementally refresh the gameweek table with polls after each league's high-water mark."""
    store = _open_store(args)
    refresh_from_high_water_marks(store, store.log.read())


def _merge(args: argparse.Namespace) -> None:
    """Merge newly loaded rows, including late-arriving ones, into the gameweek table."""
    store = _open_store(args)
    print(f"Batches merged: {merge_loaded_rows(store)}")


def _change_calendar(args: argparse.Namespace) -> None:
    """Migrate the gameweek table to the latest calendar."""
    store = _open_store(args)
    changes = change_calendar(
        store, store.log.read(), read_landed_calendar(args.calendars, store)
    )
    changes.groupBy("change").count().show()


def _verify(args: argparse.Namespace) -> None:
    """Fail if the gameweek table differs from the result of a full rebuild."""
    change_counts = dict(
        table_drift(_open_store(args)).groupBy("change").count().collect()
    )
    if change_counts:
        raise SystemExit(f"ladderlog: a rebuild would change rows: {change_counts}")


def _expire(args: argparse.Namespace) -> None:
    """Delete old snapshots that the gameweek table does not need."""
    store = _open_store(args)
    expire_snapshots(store, store.calendar(), timedelta(days=args.days))


def _compact(args: argparse.Namespace) -> None:
    """Compact the log's small files."""
    consolidate_files(_open_store(args))


def _roll_over(args: argparse.Namespace) -> None:
    """Build a gameweek table for each season in the log, using that season's calendar."""
    store = _open_store(args)
    documents = read_landed(store.spark.read, args.calendars, CALENDAR_DOCUMENT_SCHEMA)
    calendars = get_season_calendars(
        validate_and_quarantine_calendars(documents, store)
    )
    selected_calendars = {
        year: calendar
        for year, calendar in calendars.items()
        if args.season in (None, year)
    }
    if not selected_calendars:
        raise CalendarError("no usable calendar for that season")
    SeasonStores(store.spark, args.output).rebuild(store.log.read(), selected_calendars)


def _publish(args: argparse.Namespace) -> None:
    """Write the four dashboard reports."""
    store = _open_store(args)
    published = publish_reports(store.log.read(), store.gameweeks.read(), args.output)
    published.select("report", "report_rows").distinct().show()


def _export(args: argparse.Namespace) -> None:
    """Export the log as CSV files to a new directory."""
    write_log_csv(_open_store(args).log.read(), args.output)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on a landing directory or on the store's log."""
    store = _open_store(args, may_be_new=args.job in _DOCUMENT_JOBS)
    if args.job in _DOCUMENT_JOBS:
        job = _DOCUMENT_JOBS[args.job](
            stream_documents(store.spark, args.documents), store
        )
    else:
        job = _LOG_JOBS[args.job](stream_log(store.spark, store.log.path.uri), store)
    job.start(args.every).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Run a query on a dataset or a store; show its first rows or write them all as Parquet."""
    options = {"label": args.label} if args.label else {}
    result = get_all_queries()[args.name](build_session(), args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list(_args: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in get_all_queries().items():
        print(f"{name:28}{query.__doc__}")


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_PATH_ARG_HELP = {
    "store": "folder of the season's tables",
    "documents": "landing folder of league documents",
    "calendars": "landing folder of calendar documents",
    "backfill": "Parquet table of hand-typed history",
    "rosters": "Parquet table of rosters; without it, names come from the league documents",
    "data": "folder of input tables",
    "output": "folder to write to",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ladderlog", description="Fantasy-league standings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}",
                required=True,
                metavar="PATH",
                help=_PATH_ARG_HELP[path_arg],
            )
        return subparser

    load_parser = add_command(
        "load", _load, "store", "documents", "calendars", "backfill"
    )
    load_parser.add_argument(
        "--rosters", metavar="PATH", help=_PATH_ARG_HELP["rosters"]
    )
    load_parser.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        default=DEFAULT_CUTOFF,
        help="backfill leagues that start later",
    )
    load_parser.add_argument(
        "--append-only", action="store_true", help="leave the gameweek table alone"
    )
    add_command("rebuild", _rebuild, "store", "calendars")
    add_command("refresh", _refresh, "store")
    add_command("merge", _merge, "store")
    add_command("change-calendar", _change_calendar, "store", "calendars")
    add_command("verify", _verify, "store")
    expire_parser = add_command("expire", _expire, "store")
    expire_parser.add_argument(
        "--days", type=int, default=DEFAULT_RETENTION.days, help="days kept whole"
    )
    add_command("consolidate", _compact, "store")
    roll_over_parser = add_command(
        "roll-over", _roll_over, "store", "calendars", "output"
    )
    roll_over_parser.add_argument(
        "--season", type=int, help="only the season that starts in this year"
    )
    add_command("publish", _publish, "store", "output")
    add_command("export", _export, "store", "output")
    stream_parser = add_command("stream", _stream, "store")
    stream_parser.add_argument("job", choices=[*_DOCUMENT_JOBS, *_LOG_JOBS])
    stream_parser.add_argument(
        "--documents", metavar="PATH", help=_PATH_ARG_HELP["documents"]
    )
    stream_parser.add_argument(
        "--every", help="keep running, at an interval like '5 minutes'"
    )
    query_parser = add_command("query", _query, "data")
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument(
        "--label", help="the gameweek that filter_gameweek shows, such as GW7"
    )
    query_parser.add_argument("--output", metavar="PATH", help=_PATH_ARG_HELP["output"])
    add_command("list", _list)
    return parser

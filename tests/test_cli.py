"""End-to-end CLI tests covering the store lifecycle."""

from datetime import date

import pytest

from ladderlog.catalog import get_all_queries
from ladderlog.cli import main
from ladderlog.plans.daily_load import LoadInputs
from ladderlog.plans.seasons import SeasonStores
from ladderlog.schemas import BACKFILL_SCHEMA, LEAGUE_DOCUMENT_SCHEMA
from ladderlog.sources.dataset import Dataset
from ladderlog.sources.landing import write_to_landing
from ladderlog.sources.log_csv import read_log_csv
from ladderlog.streaming.reports import FRESHNESS
from tests.support import assert_same_rows, document, make_df, collect_sorted_rows


def test_load_maintain_and_publish(spark, awkward_dir, store, tmp_path):
    inputs = LoadInputs.landed_from(Dataset(spark, awkward_dir))
    calendars_arg = f"--calendars={inputs.calendar_documents}"
    load_args = [
        f"--backfill={inputs.backfill_records}",
        f"--rosters={inputs.rosters}",
        calendars_arg,
    ]

    def run_cli(*args: str) -> None:
        main([*args, f"--store={store.root.uri}"])

    def append_document(name: str, doc: dict) -> None:
        write_to_landing(
            make_df(spark, LEAGUE_DOCUMENT_SCHEMA, [doc]), str(tmp_path / name)
        )
        run_cli("load", "--append-only", f"--documents={tmp_path / name}", *load_args)

    run_cli(
        "load",
        f"--documents={inputs.league_documents}",
        "--cutoff=2025-08-31",
        *load_args,
    )
    append_document("new", document(901, "2026-07-09", {1: 70}))
    run_cli("refresh")
    append_document("late", document(902, "2025-08-20", {1: 80}))
    with pytest.raises(SystemExit, match="a rebuild would change"):
        run_cli("verify")
    run_cli("merge")
    run_cli("verify")
    run_cli("change-calendar", calendars_arg)
    incremental_result = store.gameweeks.read().toArrow()
    assert {(70,), (80,)} <= set(collect_sorted_rows(incremental_result, "event_total"))

    run_cli("expire", "--days=30")
    run_cli("consolidate")
    run_cli("rebuild", calendars_arg)
    assert_same_rows(store.gameweeks.read(), incremental_result)

    run_cli(
        "roll-over", calendars_arg, "--season=2025", f"--output={tmp_path / 'seasons'}"
    )
    scores = set(
        collect_sorted_rows(
            SeasonStores(spark, str(tmp_path / "seasons")).read(),
            "season",
            "event_total",
        )
    )
    assert (2025, 80) in scores and (2025, 70) not in scores

    run_cli("publish", f"--output={tmp_path / 'dashboard'}")
    run_cli("stream", "freshness")
    main(
        [
            "query",
            "last_update",
            f"--data={store.root.uri}",
            f"--output={tmp_path / 'fresh'}",
        ]
    )
    published_df = spark.read.parquet(str(tmp_path / "dashboard" / "last_update"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "fresh")), published_df)
    assert_same_rows(
        store.table(FRESHNESS).read().select(*published_df.columns), published_df
    )

    run_cli("export", f"--output={tmp_path / 'csv'}")
    assert (
        read_log_csv(spark, str(tmp_path / "csv")).count() == store.log.read().count()
    )


def test_backfill_without_rosters_resolves_names_from_documents(spark, store, tmp_path):
    def load(day: str, leagues: list[int], doc: dict) -> list[tuple]:
        backfill_rows = [(league, date(2025, 8, 20), league) for league in leagues]
        make_df(spark, BACKFILL_SCHEMA, backfill_rows).write.parquet(
            f"{tmp_path}/{day}/typed"
        )
        write_to_landing(
            make_df(spark, LEAGUE_DOCUMENT_SCHEMA, [doc]), f"{tmp_path}/{day}/landed"
        )
        inputs = [
            f"--documents={tmp_path}/{day}/landed",
            f"--backfill={tmp_path}/{day}/typed",
        ]
        main(
            [
                "load",
                "--append-only",
                f"--store={store.root.uri}",
                "--calendars=unread",
                *inputs,
            ]
        )
        return collect_sorted_rows(
            store.log.read([date(2025, 8, 20)]), "league_id", "entry_name"
        )

    assert load("first", [2, 3], document(1, "2025-09-10", {1: 5})) == []
    resolved_names = load(
        "second", [1, 2, 3], document(2, "2025-09-11", {2: 5}, league_id=2)
    )
    assert resolved_names == [(1, "Team 1"), (2, "Team 2")]


@pytest.mark.parametrize(
    ("label", "shown"), [("GW7", {("GW7",)}), ("GW99", set()), ("7", set())]
)
def test_query_filters_by_gameweek_label(spark, small_dir, tmp_path, label, shown):
    output = str(tmp_path / "table")
    options = [f"--label={label}", f"--data={small_dir}", f"--output={output}"]
    main(["query", "filter_gameweek", *options])
    assert set(collect_sorted_rows(spark.read.parquet(output), "gameweek")) == shown


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_invalid_input_path_raises_error(store, tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        main(
            [
                "publish",
                f"--store={store.root.uri}",
                f"--output={tmp_path / 'dashboard'}",
            ]
        )
    with pytest.raises(FileNotFoundError):
        main(["query", "last_update", f"--data={store.root.uri}"])
    with pytest.raises(FileNotFoundError, match="no log"):
        main(["query", "team_summary", f"--data={tmp_path}"])


def test_document_stream_requires_documents_option(store, capsys):
    with pytest.raises(SystemExit):
        main(["stream", "snapshots", f"--store={store.root.uri}"])
    assert "--documents" in capsys.readouterr().err

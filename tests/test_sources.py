"""Tests for readers and writers. All payloads, including the malformed ones, are synthetic."""

import csv
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from ladderlog.audits.payloads import payload_schema_drift
from ladderlog.operators.queries import has_initial_data
from ladderlog.operators.snapshots import build_snapshot_rows
from ladderlog.plans.rebuild import rebuild_gameweeks
from ladderlog.schemas import (
    ARCHIVE_SCHEMA,
    BACKFILL_SCHEMA,
    LEAGUE_DOCUMENT_SCHEMA,
    LOG_SCHEMA,
)
from ladderlog.sources import archive, calendar_documents, league_documents
from ladderlog.sources.dataset import Dataset
from ladderlog.sources.landing import write_to_landing, read_landed
from ladderlog.sources.log_csv import read_log_csv, write_log_csv
from tests.awkward import write_table
from tests.support import (
    assert_same_rows,
    at,
    document,
    make_df,
    poll,
    collect_sorted_rows,
)

BODY = {
    "standings": [
        {
            "league_entry": 10,
            "event_total": 60,
            "last_rank": 2,
            "rank": 1,
            "bench": [1],
        },
        {"rank": 2, "last_rank": 1, "event_total": 41, "league_entry": 11},
        {"league_entry": 12},
        {"league_entry": None},
    ],
    "league_entries": [
        {
            "id": 10,
            "entry_name": "Alpha",
            "player_first_name": "Ada",
            "player_last_name": "Ray",
        },
        {
            "id": 11,
            "entry_name": "Beta",
            "player_first_name": None,
            "player_last_name": "Lee",
        },
        {"id": 11, "entry_name": "Gamma"},
        {"id": None, "entry_name": "Nobody"},
    ],
}


def test_document_is_parsed_into_rows_with_names_and_flags(spark):
    record = document(1, "2025-09-01 06:00:00.75", payload=json.dumps(BODY))
    validated_df = league_documents.validate_documents(
        make_df(spark, LEAGUE_DOCUMENT_SCHEMA, [record])
    )
    snapshots_df = build_snapshot_rows(
        league_documents.filter_valid_documents(validated_df)
    )
    assert collect_sorted_rows(
        snapshots_df, "league_entry", "entry_name", "player_name", "best_gw", "progress"
    ) == [
        (10, "Alpha", "Ada Ray", "best", "green"),
        (11, "Beta", " Lee", "", "red"),
        (11, "Gamma", " ", "", "red"),
        (12, None, None, "", ""),
        (None, None, None, "", ""),
    ]
    assert set(collect_sorted_rows(snapshots_df, "updated_at")) == {
        (at("2025-09-01 06:00"),)
    }


def test_large_document_is_parsed_without_truncation(spark):
    record = document(1, "2025-09-01", {team: team % 50 for team in range(30_000)})
    long_name = 'é"' * 100_000
    record["payload"] = record["payload"].replace('"Team 0"', json.dumps(long_name))
    documents_df = make_df(spark, LEAGUE_DOCUMENT_SCHEMA, [record])

    snapshots_df = build_snapshot_rows(
        league_documents.validate_documents(documents_df)
    )
    expected = [(team, f"Team {team}" if team else long_name) for team in range(30_000)]
    assert collect_sorted_rows(snapshots_df, "league_entry", "entry_name") == expected
    assert payload_schema_drift(documents_df).count() == 6


def test_invalid_documents_are_quarantined_unchanged_with_first_failed_check(
    spark, store
):
    valid_payload = json.dumps(BODY)
    invalid_cases = [
        (None, valid_payload, "http_error"),
        (503, "<html>", "http_error"),
        (200, valid_payload[:-1], "malformed"),
        (200, json.dumps({"standings": [{"rank": "x"}]}), "missing_array"),
        (200, valid_payload.replace("standings", "Standings"), "missing_array"),
        (200, valid_payload.replace("60", "60.0"), "bad_value"),
        (200, valid_payload.replace('"Alpha"', "7"), "bad_value"),
    ]
    records = [
        document(n, "2025-09-01", http_status=status, payload=payload)
        for n, (status, payload, _) in enumerate(
            [*invalid_cases, (200, valid_payload, "valid")]
        )
    ]
    league_documents.validate_and_quarantine_documents(
        make_df(spark, LEAGUE_DOCUMENT_SCHEMA, records), store
    )
    quarantine_df = store.table(league_documents.QUARANTINE).read()
    quarantined_rows = collect_sorted_rows(
        quarantine_df, "fetch_id", "http_status", "payload", "verdict"
    )
    assert quarantined_rows == [(n, *case) for n, case in enumerate(invalid_cases)]


def test_landing_round_trip_is_lossless(spark, awkward_dir, tmp_path):
    documents_df = Dataset(spark, awkward_dir).league_documents
    write_to_landing(documents_df, str(tmp_path))
    assert_same_rows(
        read_landed(spark.read, str(tmp_path), LEAGUE_DOCUMENT_SCHEMA), documents_df
    )


def test_truncated_line_does_not_fail_file_read(spark, tmp_path):
    line = json.dumps(document(1, "2025-09-01"), default=str)
    (tmp_path / "poll.json").write_text(f"{line[:40]}\n{line}\n")
    documents_df = read_landed(spark.read, str(tmp_path), LEAGUE_DOCUMENT_SCHEMA)
    validated_df = league_documents.validate_documents(documents_df)
    assert collect_sorted_rows(validated_df, "verdict", "payload") == [
        ("bad_envelope", line[:40]),
        ("valid", None),
    ]


def test_invalid_calendars_are_quarantined_and_skipped(spark, awkward_dir, store):
    documents_df = Dataset(spark, awkward_dir).calendar_documents
    validated_df = calendar_documents.validate_and_quarantine_calendars(
        documents_df, store
    )
    assert calendar_documents.get_latest_calendar(validated_df).deadlines[2] == at(
        "2025-08-26"
    )
    verdict_counts_df = (
        store.table(calendar_documents.QUARANTINE).read().groupBy("verdict").count()
    )
    assert dict(collect_sorted_rows(verdict_counts_df)) == {
        "malformed": 2,
        "missing_array": 1,
        "bad_id": 2,
        "bad_deadline": 2,
        "repeated_id": 1,
    }


def test_invalid_archive_rows_are_quarantined_with_reason(spark, store):
    valid_row = {
        "league_entry": 1,
        "gameweek": "GW7",
        "update_text": "2025-03-15 04:15:14+07",
    }
    invalid_overrides = [
        {"league_entry": None},
        {"gameweek": "GWnan"},
        {"update_text": "2025-02-30T00:00:00Z"},
    ]
    archive_df = make_df(
        spark,
        ARCHIVE_SCHEMA,
        [
            {"league_id": 1} | valid_row | override
            for override in [{}, *invalid_overrides]
        ],
    )
    imported_df = archive.import_archive(archive_df, store)
    assert collect_sorted_rows(imported_df, "gameweek_no", "updated_at") == [
        (7, at("2025-03-14 21:15:14"))
    ]
    reasons = collect_sorted_rows(store.table(archive.QUARANTINE).read(), "reason")
    assert reasons == [("bad_gameweek",), ("bad_time",), ("no_team",)]


EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "null",
    '"',
    '""',
    '\\"',
    "\\",
    ",",
    "a\r\nb",
    "\r",
    "\n",
    "#",
    "\0",
]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text() | st.text(' ,"\\\r\n\ta'), min_size=30, max_size=30))
def test_csv_round_trip_preserves_arbitrary_names(spark, tmp_path_factory, names):
    names = [*EDGE_CASE_NAMES, *names]
    log_rows = [
        poll(n, "2025-09-01", entry_name=name, player_name=name)
        for n, name in enumerate(names)
    ]
    output_dir = str(tmp_path_factory.mktemp("export") / "log")
    write_log_csv(make_df(spark, LOG_SCHEMA, log_rows), output_dir)
    result = collect_sorted_rows(
        read_log_csv(spark, output_dir), "league_entry", "entry_name", "player_name"
    )
    assert result == [(n, name, name) for n, name in enumerate(names)]


def test_csv_round_trip_preserves_nul_adjacent_to_quote(spark, tmp_path):
    names = ['"\0', '\0"', '"\0\0']
    log_rows = [poll(n, "2025-09-01", entry_name=name) for n, name in enumerate(names)]
    write_log_csv(make_df(spark, LOG_SCHEMA, log_rows), str(tmp_path / "log"))
    result = read_log_csv(spark, str(tmp_path / "log"))
    assert collect_sorted_rows(result, "league_entry", "entry_name") == list(
        enumerate(names)
    )


def test_csv_is_readable_by_standard_parser(spark, tmp_path):
    log_df = make_df(
        spark, LOG_SCHEMA, [poll(1, "2025-09-01 06:00", entry_name='a "b",\n\\c')]
    )
    write_log_csv(log_df, str(tmp_path / "log"))
    (csv_path,) = (tmp_path / "log").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert (row["entry_name"], row["update_text"]) == (
        'a "b",\n\\c',
        "2025-09-01T06:00:00+00:00",
    )


def test_store_backed_dataset_reads_stored_gameweek_table(spark, awkward_dir, store):
    derived = Dataset(spark, awkward_dir)
    rebuild_gameweeks(store, derived.log, derived.calendar)
    stored = Dataset(spark, store.root.uri)
    assert stored.log.isEmpty() and stored.calendar == derived.calendar
    assert_same_rows(stored.gameweeks, derived.gameweeks)
    assert_same_rows(stored.nameless_gameweeks, derived.nameless_gameweeks)
    assert_same_rows(stored.points, derived.points)


def test_has_initial_data_is_false_when_log_is_missing(spark, tmp_path):
    write_table(
        tmp_path,
        "league_documents",
        LEAGUE_DOCUMENT_SCHEMA,
        [document(1, "2025-09-01")],
    )
    write_table(tmp_path, "backfill_records", BACKFILL_SCHEMA, [])
    assert collect_sorted_rows(has_initial_data(spark, str(tmp_path))) == [
        (1, False, None)
    ]

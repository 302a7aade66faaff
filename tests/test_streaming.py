"""Streaming job tests. The feed fixtures restart a job per batch, so state must come from the store."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ladderlog.operators.snapshots import build_snapshot_rows
from ladderlog.plans.rebuild import rebuild_gameweeks
from ladderlog.schemas import LEAGUE_DOCUMENT_SCHEMA, LOG_SCHEMA
from ladderlog.sources import league_documents
from ladderlog.sources.dataset import Dataset
from ladderlog.sources.landing import write_to_landing
from ladderlog.sources.league_documents import (
    validate_documents,
    filter_valid_documents,
)
from ladderlog.sql_specs import load_sql_spec
from ladderlog.streaming import dedupe, fetches, ingest, lead_changes, reports, state
from ladderlog.streaming.batches import StreamingJob, stream_documents, stream_log
from ladderlog.streaming.sessions import (
    POLLING_SESSIONS,
    read_polling_sessions,
    track_polling_sessions,
)
from tests.support import (
    CALENDAR,
    Stopped,
    assert_same_rows,
    at,
    list_data_files,
    document,
    make_df,
    poll,
    find_rewritten_partitions,
    collect_sorted_rows,
    run_sql,
)


def run_twice_over(job: StreamingJob) -> None:
    """Fail a job between a batch's writes and its checkpoint commit, then restart to replay it."""

    def handle_and_fail(batch_df):
        job.handle(batch_df)
        raise Stopped

    with pytest.raises(StreamingQueryException, match="Stopped"):
        replace(job, handle=handle_and_fail).catch_up()
    job.catch_up()


@pytest.fixture
def feed_log(spark, store, tmp_path):
    def feed(job, rows: list[dict], run=StreamingJob.catch_up) -> None:
        source_dir = str(tmp_path / "feed")
        make_df(spark, LOG_SCHEMA, rows).write.parquet(source_dir, mode="append")
        run(job(stream_log(spark, source_dir), store))

    return feed


@pytest.fixture
def feed_documents(spark, store, tmp_path):
    def feed(job, rows: list[dict], run=StreamingJob.catch_up) -> None:
        landing_dir = str(tmp_path / "landing")
        write_to_landing(make_df(spark, LEAGUE_DOCUMENT_SCHEMA, rows), landing_dir)
        run(job(stream_documents(spark, landing_dir), store))

    return feed


def test_each_fetch_is_logged_once_across_batches_and_replays(store, feed_documents):
    first_doc = document(1, "2025-09-02", {1: 5, 2: 7})
    late_doc = document(2, "2025-08-20", {1: 3})
    failed_doc = document(3, "2025-09-02", http_status=503)
    feed_documents(ingest.ingest_snapshots, [first_doc, first_doc, failed_doc])
    feed_documents(ingest.ingest_snapshots, [first_doc, late_doc], run_twice_over)
    log_rows = collect_sorted_rows(
        store.log.read(), "fetch_id", "league_entry", "best_gw"
    )
    assert log_rows == [(1, 1, ""), (1, 2, "best"), (2, 1, "best")]
    quarantine_df = store.table(league_documents.QUARANTINE).read()
    assert collect_sorted_rows(quarantine_df, "fetch_id", "verdict") == [
        (3, "http_error")
    ]


def test_partially_written_fetch_is_completed_on_restart(
    store, feed_documents, monkeypatch
):
    original_append = store.append_to_log

    def append_one_team_and_fail(df):
        original_append(df.filter("league_entry = 1"))
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(store, "append_to_log", append_one_team_and_fail)
        feed_documents(
            ingest.ingest_snapshots, [document(1, "2025-09-02", {1: 5, 2: 7})]
        )
    feed_documents(ingest.ingest_snapshots, [])
    assert collect_sorted_rows(store.log.read(), "league_entry") == [(1,), (2,)]


def test_late_document_fills_gap_without_overwriting_newer_rows(
    spark, store, feed_documents
):
    log_rows = [
        poll(1, "2025-08-20", event_total=1),
        poll(1, "2025-09-02", event_total=2),
    ]
    store.append_to_log(make_df(spark, LOG_SCHEMA, log_rows))
    rebuild_gameweeks(store, store.log.read(), CALENDAR)
    files_before = list_data_files(store.gameweeks)

    feed_documents(ingest.ingest_gameweeks, [document(1, "2025-09-04", {1: 30})])
    late_docs = [document(2, "2025-09-03", {1: 20}), document(3, "2025-08-25", {1: 10})]
    feed_documents(ingest.ingest_gameweeks, late_docs, run_twice_over)
    gameweek_rows = collect_sorted_rows(
        store.gameweeks.read(), "gameweek_no", "event_total"
    )
    assert gameweek_rows == [(1, 1), (2, 10), (3, 30)]
    assert find_rewritten_partitions(store.gameweeks, files_before) == {
        "gameweek_no=2",
        "gameweek_no=3",
    }


def test_only_newer_poll_retracts_green_from_team_summary(store, feed_log):
    job = partial(reports.track_team_summary, calendar=CALENDAR)
    up = {"rank": 1, "last_rank": 2}
    down = {"rank": 3, "last_rank": 2}
    feed_log(
        job,
        [
            poll(1, "2025-08-20", **up),
            poll(1, "2025-08-25", **up),
            poll(2, "2025-08-20"),
        ],
    )
    assert collect_sorted_rows(reports.read_team_summary(store)) == [
        (1, 1, 2, 2, 0, 4),
        (1, 2, 1, 0, 0, 0),
    ]
    feed_log(
        job,
        [poll(1, "2025-08-19", **down), poll(1, "2025-08-26", **down)],
        run_twice_over,
    )
    assert collect_sorted_rows(reports.read_team_summary(store)) == [
        (1, 1, 2, 1, 1, 1),
        (1, 2, 1, 0, 0, 0),
    ]


def test_league_becomes_stale_without_receiving_rows(store, feed_log):
    def read_freshness() -> list[tuple]:
        return collect_sorted_rows(
            store.table(reports.FRESHNESS).read().drop("last_update")
        )

    feed_log(
        reports.track_freshness,
        [poll(1, "2025-09-01"), poll(2, "2025-09-15", league_id=2)],
    )
    assert read_freshness() == [(1, 1_209_600, False), (2, 0, False)]
    next_batch = [
        poll(2, "2025-09-15 00:00:01", league_id=2),
        poll(2, "2025-01-01", league_id=2),
    ]
    feed_log(reports.track_freshness, next_batch)
    assert read_freshness() == [(1, 1_209_601, True), (2, 0, False)]


def test_late_poll_merges_two_sessions(store, feed_log):
    feed_log(track_polling_sessions, [poll(1, "2025-10-25"), poll(1, "2025-11-10")])
    assert read_polling_sessions(store).count() == 2
    feed_log(
        track_polling_sessions,
        [poll(1, "2025-11-02"), poll(2, "2025-11-10")],
        run_twice_over,
    )
    assert collect_sorted_rows(read_polling_sessions(store)) == [
        (1, at("2025-10-25"), at("2025-11-10"), 3)
    ]


@pytest.mark.parametrize(
    ("job", "layout"),
    [
        (partial(reports.track_team_summary, calendar=CALENDAR), reports.TEAM_SUMMARY),
        (track_polling_sessions, POLLING_SESSIONS),
        (lead_changes.alert_lead_changes, lead_changes.LEADERS),
    ],
    ids=["summary", "sessions", "leaders"],
)
def test_state_is_written_only_for_leagues_in_batch(store, feed_log, job, layout):
    table = store.table(layout)
    feed_log(
        job, [poll(1, "2025-08-20", league_id=league, total=1) for league in range(600)]
    )
    files_before = set(table.read().inputFiles())
    feed_log(
        job, [poll(1, "2025-08-25", league_id=league, total=2) for league in range(60)]
    )
    assert files_before < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (1, 600),
        (2, 60),
    ]


@pytest.mark.parametrize("listed_leagues", [0, 100])
def test_bucket_is_compacted_at_version_limit(
    spark, store, monkeypatch, listed_leagues
):
    monkeypatch.setattr(state, "MAX_VERSIONS", 2)
    monkeypatch.setattr(state, "_MAX_LISTED_LEAGUES", listed_leagues)
    schema = "league_id bigint, total bigint"
    layout = state.state_layout("totals", schema)
    table = store.table(layout)
    totals = state.KeyedState(store, layout, ["league_id"])

    def update_totals(rows: list[tuple]) -> None:
        batch_df = make_df(spark, schema, rows)
        max_total = F.max("total").alias("total")
        totals.update(
            batch_df,
            lambda state_df: state_df.union(batch_df)
            .groupBy("league_id")
            .agg(max_total),
        )

    update_totals([(league, 5) for league in range(60)])
    files_before = list_data_files(table)
    update_totals([(7, 9)])
    update_totals([(7, 6)])
    assert (
        len(files_before) > 10
        and len(find_rewritten_partitions(table, files_before)) == 1
    )
    assert table.read().count() == 60
    assert collect_sorted_rows(totals.read()) == [
        (league, 9 if league == 7 else 5) for league in range(60)
    ]


def test_league_filter_is_pushed_down_for_small_batch(spark, store):
    table = store.table(state.state_layout("leagues", "league_id bigint"))
    table.append(spark.range(60).selectExpr("id AS league_id", "1 AS version"))
    matched_df = state.read_matching_partitions(
        table, make_df(spark, "league_id bigint", [(3,), (7,), (7,)])
    )
    assert collect_sorted_rows(matched_df, "league_id") == [(3,), (7,)]
    assert "In(league_id" in matched_df._jdf.queryExecution().executedPlan().toString()


def test_duplicates_are_removed_regardless_of_lateness(store, feed_log):
    feed_log(
        dedupe.dedupe_log, [poll(None, "2025-09-01"), poll(1, "2025-09-01", total=1)]
    )
    late_polls = [
        poll(None, "2025-09-01", "2027-01-01"),
        poll(1, "2025-09-01", "2027-01-01", total=2),
    ]
    feed_log(dedupe.dedupe_log, late_polls, run_twice_over)
    distinct_df = store.table(dedupe.DISTINCT_LOG).read()
    assert collect_sorted_rows(distinct_df, "league_entry", "total") == [
        (1, 1),
        (1, 2),
        (None, None),
    ]


def test_leader_state_persists_and_alerts_are_emitted_once(store, feed_log):
    job = lead_changes.alert_lead_changes
    feed_log(job, [poll(1, "2025-09-02", total=9), poll(2, "2025-09-02", total=9)])
    late_poll = poll(3, "2025-09-01", "2025-09-03", total=50)
    replayed_poll = poll(4, "2025-09-02", "2025-09-03", total=50)
    feed_log(
        job, [late_poll, replayed_poll, poll(2, "2025-09-04", total=12)], run_twice_over
    )
    alerts_df = store.table(lead_changes.LEAD_CHANGES).read().drop("snapshot_date")
    assert collect_sorted_rows(alerts_df) == [(1, at("2025-09-04"), 1, 2, 12)]


def test_only_fetches_over_one_day_late_are_routed_to_late_table(store, feed_documents):
    timeout = document(1, "2025-09-01 10:05", http_status=None)
    feed_documents(fetches.track_fetch_health, [timeout])
    at_cutoff = document(
        2, "2025-09-01 10:10", http_status=500, landed_at=at("2025-09-02 10:10")
    )
    past_cutoff = document(
        3, "2025-09-01 10:10", landed_at=at("2025-09-02 10:10:00.000001")
    )
    feed_documents(
        fetches.track_fetch_health, [timeout, at_cutoff, past_cutoff], run_twice_over
    )
    health_df = store.table(fetches.FETCH_HEALTH).read().drop("fetch_date")
    assert collect_sorted_rows(health_df) == [(at("2025-09-01 10:00"), 2, 1, 1, 1)]
    assert collect_sorted_rows(
        store.table(fetches.LATE_FETCHES).read(), "fetch_id"
    ) == [(3,)]


def test_retry_is_matched_across_midnight_in_any_arrival_order(store, feed_documents):
    def make_failed_fetch(fetch_id: int, fetched_at: str) -> dict:
        return document(fetch_id, fetched_at, http_status=500)

    def read_retries() -> list[tuple]:
        return collect_sorted_rows(
            store.table(fetches.FETCH_RECOVERY).read(), "fetch_id", "retry_fetch_id"
        )

    job = fetches.track_fetch_recovery
    feed_documents(
        job,
        [
            make_failed_fetch(1, "2025-09-01 23:30"),
            make_failed_fetch(2, "2025-09-01 23:29:59"),
        ],
    )
    assert read_retries() == [(1, None), (2, None)]
    feed_documents(
        job, [document(4, "2025-09-02 00:30"), document(3, "2025-09-02 00:30")]
    )
    feed_documents(
        job,
        [
            make_failed_fetch(5, "2025-09-01 23:50"),
            make_failed_fetch(6, "2025-09-02 00:30"),
        ],
    )
    assert read_retries() == [(1, 3), (2, None), (5, 3), (6, None)]


def test_out_of_order_micro_batches_match_batch_summary(
    spark, store, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    source_dir = str(tmp_path / "feed")
    dataset.log.repartition(3).write.parquet(source_dir)
    job = reports.track_team_summary(
        stream_log(spark, source_dir, 1), store, dataset.calendar
    )
    query = job.start(every="1 millisecond")
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    expected = run_sql(load_sql_spec("progress_counts"), awkward_dir).drop_columns(
        "best_points"
    )
    assert_same_rows(reports.read_team_summary(store).drop("gameweeks"), expected)


def test_deduplication_across_micro_batches_matches_batch_result(
    spark, store, awkward_dir, tmp_path
):
    documents_df = Dataset(spark, awkward_dir).league_documents
    landing_dir = str(tmp_path / "landing")
    write_to_landing(documents_df.repartition(3), landing_dir)
    ingest.ingest_snapshots(stream_documents(spark, landing_dir, 1), store).catch_up()
    expected_df = build_snapshot_rows(
        filter_valid_documents(validate_documents(documents_df.distinct()))
    )
    assert_same_rows(store.log.read().select(*expected_df.columns), expected_df)

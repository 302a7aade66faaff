from datetime import date, timedelta

from pyspark.sql import Column

from ladderlog.functions import labels, names, strict_json, times
from tests.support import at, make_df


def assert_expression_results(
    spark, schema: str, expression: Column, cases: dict
) -> None:
    """Assert that the expression maps each input key in `cases` to its expected value."""
    rows = [key if isinstance(key, tuple) else (key,) for key in cases]
    results = make_df(spark, schema, rows).select(expression).toArrow()[0].to_pylist()
    assert dict(zip(cases, results)) == cases


def test_player_name_always_includes_separator(spark):
    cases = {
        ("Ada", "Ray"): "Ada Ray",
        (None, "Lee"): " Lee",
        ("Ada", None): "Ada ",
        (None, None): " ",
    }
    assert_expression_results(
        spark,
        "player_first_name string, player_last_name string",
        names.player_name(),
        cases,
    )


def test_manager_key_only_lowercases_and_trims_spaces(spark):
    cases = {
        (" ÅDA ", "Ray"): "åda ray",
        ("a\t", "b"): "a\t b",
        (" ", "b"): None,
        ("a", None): None,
    }
    assert_expression_results(
        spark,
        "player_first_name string, player_last_name string",
        names.manager_key(),
        cases,
    )


def test_rank_progress(spark):
    cases = {(1, 2): "green", (2, 1): "red", (2, 2): "", (1, None): "", (None, 1): ""}
    assert_expression_results(
        spark, "rank bigint, last_rank bigint", labels.rank_progress(), cases
    )


def test_progress_symbol(spark):
    cases = {
        "green": "\U0001f7e2⬆️",
        "red": "\U0001f534⬇️",
        "": "➖",
        "amber": None,
        None: None,
    }
    assert_expression_results(
        spark, "progress string", labels.progress_symbol("progress"), cases
    )


def test_gameweek_labels(spark):
    assert_expression_results(
        spark,
        "n bigint",
        labels.gameweek_label("n"),
        {7: "GW7", 10: "GW10", None: None},
    )
    invalid = ["", "GW", "gw7", "GW7 ", "GW7\n", "GW-1", None]
    cases = {"GW7": 7, "GW010": 10} | dict.fromkeys(invalid)
    assert_expression_results(
        spark, "label string", labels.gameweek_number("label"), cases
    )


def test_parse_instant_requires_valid_timestamp_with_timezone(spark):
    valid = [
        "2025-08-22T00:00:00Z",
        "2025-08-22T00:00Z",
        "2025-08-22T07:00:00+07",
        "2025-08-22T05:30:00.000+0530",
        "2025-08-21T20:30-03:30",
    ]
    invalid = [
        "2025-08-22",
        "2025-08-22T00:00:00",
        "2025-02-30T00:00:00Z",
        "now",
        "",
        None,
    ]
    cases = dict.fromkeys(valid, at("2025-08-22")) | dict.fromkeys(invalid)
    assert_expression_results(spark, "text string", times.parse_instant("text"), cases)


def test_format_instant_uses_utc_across_dst_transitions(spark):
    cases = {
        at("2025-09-01 06:00:00.999999"): "2025-09-01T06:00:00+00:00",
        at("2025-11-02 04:45"): "2025-11-02T04:45:00+00:00",
        at("2026-03-08 02:30"): "2026-03-08T02:30:00+00:00",
        at("1969-12-31 23:59:59.5"): "1969-12-31T23:59:59+00:00",
        None: None,
    }
    assert_expression_results(spark, "at timestamp", times.format_instant("at"), cases)


def test_days_and_hours_are_utc(spark):
    instant = at("2026-03-08 00:59:59.5")
    assert_expression_results(
        spark, "at timestamp", times.utc_day("at"), {instant: date(2026, 3, 8)}
    )
    assert_expression_results(
        spark, "at timestamp", times.utc_hour("at"), {instant: at("2026-03-08")}
    )
    assert_expression_results(
        spark,
        "at timestamp",
        times.whole_seconds("at"),
        {instant: at("2026-03-08 00:59:59")},
    )
    assert_expression_results(
        spark,
        "day date",
        times.utc_midnight("day"),
        {date(2026, 3, 8): at("2026-03-08")},
    )


def test_add_elapsed_time_ignores_dst(spark):
    day_later = times.add_elapsed_time("at", timedelta(days=1))
    assert_expression_results(
        spark, "at timestamp", day_later, {at("2026-03-08"): at("2026-03-09")}
    )


def test_is_object_accepts_only_a_single_valid_json_object(spark):
    valid = ["{}", ' {"a": [1]}\n', '{"a": 1, "a": 2}', '{"corrupt": 1, "body": 2}']
    # Synthetic examples of malformed or non-object JSON.
    invalid = [
        None,
        "",
        "null",
        '"a"',
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}}",
        "{}]",
        '{},"a":1',
    ]
    invalid += ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}', '{"a": "\t"}']
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_expression_results(
        spark, "text string", strict_json.is_object("text"), cases
    )

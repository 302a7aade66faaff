"""Round-trip tests for pseudonymization. All PII in this file is synthetic."""

import calendar
import re
from ipaddress import IPv6Address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ladderlog.llm import queries
from ladderlog.llm.permutation import Permutation
from ladderlog.llm.pseudonyms import Pseudonymizer, pseudonymize, restore
from tests import support
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, evaluate, prose, stored

KEY = b"a key for tests"
HIDE = Pseudonymizer(KEY)
REVEAL = Pseudonymizer(KEY, step=-1)
VALUES = {
    "email": ["Jo.Doe-77@mail.example.com", "x@example.org"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "card": ["4111111111111111", "5500-0000-0000-0004", "3782 822463 10005"],
    "ssn": ["078-05-1120"],
    "ip": ["192.0.2.44", "8.8.8.8"],
    "phone": [
        "+1 (316) 555-0121",
        "316-555-0121",
        "+44 20 7946 0958",
        "+1 (123) 555-0100",
    ],
    "date": ["2024-02-29", "31.12.1999", "07/04/1976"],
}


def shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", value)))


def fails_luhn(value: str) -> bool:
    if not value.isdigit():
        return False
    doubled = "".join(str(2 * int(digit)) for digit in value[-2::-2])
    return sum(map(int, doubled + value[::-2])) % 10 != 0


def hidden(text: str) -> str:
    return HIDE.rewrite(text)[0]


@pytest.mark.parametrize("size", [1, 2, 10, 99, 100, 101])
def test_permutations_are_one_to_one(size):
    permutation = Permutation(size, KEY, "test")
    permuted = [permutation.forward(value) for value in range(size)]
    assert (
        sorted(permuted)
        == [permutation.backward(value) for value in permuted]
        == list(range(size))
    )


@pytest.mark.parametrize(("kind", "value"), [(k, v) for k in VALUES for v in VALUES[k]])
def test_pseudonyms_preserve_format_and_are_reversible(kind, value):
    text, spans = HIDE.rewrite(f"é😀 ({value}).")
    assert spans == [(kind, 4, 4 + len(value))]
    assert value not in text and shape(text) == shape(f"é😀 ({value}).")
    assert REVEAL.rewrite(text)[0] == f"é😀 ({value})."


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(value: str) -> str:
        return re.sub(r"\D", "", hidden(value))

    assert get_pseudonym_digits("4111 1111 1111 1111") == get_pseudonym_digits(
        "4111111111111111"
    )
    assert get_pseudonym_digits("+1 (316) 555-0121") == "1" + get_pseudonym_digits(
        "316.555.0121"
    )
    assert hidden("Jo@Example.org").lower() == hidden("jo@example.org")
    year, month, day = hidden("2020-03-05T10:00")[:10].split("-")
    assert hidden("5.3.2020 3/5/2020") == f"{day}.{month}.{year} {month}/{day}/{year}"
    long_form_dates = hidden("5 March 2020; March 5, 2020")
    assert re.fullmatch(
        rf"{int(day)} (\w+) {year}; \1 {int(day)}, {year}", long_form_dates
    )


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("order 2024 ", "4111 1111 1111 1111", " 12/25"),
        ("order 5551 ", "4111 1111 1111 1111", ""),
        ("", "4111.1111.1111.1111", ""),
        ("to ", "BE68 5390 0754 7034", " BANK"),
        ("", "316-555-0121", "x12"),
        ("call ", "316 555 0121", " now"),
        ("", "(316) 5550121", ""),
        ("'", "José.O'Müller@münchen.example", "'"),
        ("请联系", "someone@example.org", "谢谢"),
        ("[", "2001:db8:85a3::8a2e:370:7334", "]:443"),
        ("", "FE80::1A2B:3C4D:5E6F", "%eth0"),
        ("born ", "March 3rd, 1984", "."),
        ("", "1984/03/03", ""),
        ("", "03-04-1984", ""),
    ],
)
def test_replaces_entire_value_regardless_of_surrounding_text(before, value, after):
    text, [(_, start, end)] = HIDE.rewrite(before + value + after)
    assert (text[:start], text[start:end], text[end:]) == (before, hidden(value), after)
    assert value not in text and REVEAL.rewrite(text)[0] == before + value + after


def test_pseudonyms_are_consistent_across_ipv6_date_and_email_variants():
    address = IPv6Address("2001:db8::ff00:42:8329")
    assert IPv6Address(hidden(address.exploded)) == IPv6Address(
        hidden(address.compressed)
    )
    assert hidden("25/12/1984") == hidden("12/25/1984") != "12/25/1984"
    assert hidden("JOSÉ@example.org").lower() == hidden("josé@example.org")


@pytest.mark.parametrize(
    "month", [name for name in calendar.month_name if len(name) > 3]
)
def test_month_abbreviation_round_trips_unless_mapped_to_may(month):
    pseudonym = hidden(f"3 {month[:3]} 1984")
    assert (
        re.fullmatch(r"\d\d? \w{3} \d{4}", pseudonym)
        and pseudonym != f"3 {month[:3]} 1984"
    )
    assert (
        REVEAL.rewrite(pseudonym)[0]
        == f"3 {month if 'May' in pseudonym else month[:3]} 1984"
    )


def test_ignores_years_times_and_scope_operators():
    text = (
        " ".join(map(str, range(1990, 2100)))
        + ", 12:30:45 2024:10:11 std::cafe 13/13/2020"
    )
    assert HIDE.rewrite(text) == (text, [])


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"0124 .-/:@+()'éİx", "4111", "2001", "::", "May", "DE89"])
    )
)
def test_text_outside_spans_is_unchanged(parts):
    text = "".join(parts)
    rewritten, spans = HIDE.rewrite(text)
    bounds = [0, *(bound for _, *span in spans for bound in span), len(rewritten)]
    unchanged = (
        re.escape(rewritten[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
    )
    assert re.fullmatch(".+".join(unchanged), text)


def test_different_keys_produce_different_pseudonyms():
    assert Pseudonymizer(b"another").rewrite("4111111111111111")[0] != hidden(
        "4111111111111111"
    )


def test_invalid_values_are_unchanged():
    text = "4111111111111112 2023-02-29 000-12-3456 256.1.1.1 1.2.3.4.5 v2.0 @x"
    text += " GB00WEST12345698765432"
    assert HIDE.rewrite(text) == (text, [])


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from(sum(VALUES.values(), ["1 May 2000", "word", "12", ""])))
)
def test_round_trip(values):
    text = ", ".join(values)
    rewritten, spans = HIDE.rewrite(text)
    assert REVEAL.rewrite(rewritten)[0] == text
    assert [rewritten[start:end] for _, start, end in spans] == [
        hidden(v) for v in values if hidden(v) != v
    ]


def test_handles_edge_case_and_long_texts(spark):
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "9" * 100_000,
        "a" * 100_000 + "@",
        "1." * 50_000,
    ]
    results = evaluate(spark, lambda column: pseudonymize(column, KEY), non_pii_texts)
    assert results == [{"text": text, "spans": []} for text in non_pii_texts]

    texts = [None, f"{prose(1, 200_000)} 192.0.2.44"]
    restored = evaluate(
        spark, lambda column: restore(pseudonymize(column, KEY)["text"], KEY), texts
    )
    assert restored == texts
    assert evaluate(spark, lambda column: pseudonymize(column, KEY), []) == []


def test_pseudonymized_texts_query_replaces_all_pii_and_preserves_other_text(
    spark, season_dir
):
    with support.settings(spark, {queries.PSEUDONYM_KEY_SETTING: KEY.decode()}):
        result = collect_by_id(queries.pseudonymized_texts(spark, season_dir))
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}"
    )
    for document in stored(season_dir, "documents"):
        row = result[document["doc_id"]]
        pii_values = [
            value
            for value in pii_pattern.findall(document["text"])
            if not fails_luhn(value)
        ]
        assert row["n_replaced"] == len(pii_values)
        assert not any(value in row["text"] for value in pii_values)
        assert REVEAL.rewrite(row["text"])[0] == document["text"]


def test_warns_when_key_is_not_configured(spark, small_dir):
    with pytest.warns(UserWarning, match="anyone can undo"):
        queries.pseudonymized_texts(spark, small_dir)

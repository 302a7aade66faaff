"""Fuzz document validation and schema drift against Python's JSON parser, including corrupt input."""

import json
from collections import Counter
from random import Random

import pytest

from ladderlog.audits.payloads import payload_schema_drift
from ladderlog.schemas import ENTRY_NAME_COLUMNS, LEAGUE_DOCUMENT_SCHEMA, METRIC_COLUMNS
from ladderlog.sources.league_documents import validate_documents
from tests.support import document, make_df, collect_sorted_rows

KNOWN_FIELDS = {
    "standings": dict.fromkeys(["league_entry", *METRIC_COLUMNS], int),
    "league_entries": {"id": int} | dict.fromkeys(ENTRY_NAME_COLUMNS, str),
}
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}
VALID_VALUES_BY_TYPE = {
    int: [None, 0, -7, 2**63 - 1, -(2**63)],
    str: [None, "", "7", "null", '{"a": 1}', '":', "\\", "é🦦\n\0", "NaN"],
}
FUZZ_VALUES = [
    *VALID_VALUES_BY_TYPE[int],
    *VALID_VALUES_BY_TYPE[str],
    True,
    1.0,
    -1e-7,
    2**63,
    [],
    {},
    [{"a": 1}],
    {"id": "x"},
]


def random_payload(rng: Random) -> str:
    def maybe_fuzz(value):
        return value if rng.random() < 0.96 else rng.choice(FUZZ_VALUES)

    def random_extra_fields() -> dict:
        names = ["", "1", "-", ":2", 'a"', "\\", "Rank", "body", "corrupt", "é"]
        return {name: rng.choice(FUZZ_VALUES) for name in rng.sample(names, 2)}

    def random_element(fields: dict[str, type]) -> dict:
        names = rng.sample(list(fields), 3)
        return random_extra_fields() | {
            name: maybe_fuzz(rng.choice(VALID_VALUES_BY_TYPE[fields[name]]))
            for name in names
        }

    body = random_extra_fields() | {
        section: maybe_fuzz([maybe_fuzz(random_element(fields)) for _ in range(2)])
        for section, fields in KNOWN_FIELDS.items()
    }
    separators = rng.choice([(",", ":"), (" ,\n", " :\t")])
    text = json.dumps(maybe_fuzz(body), separators=separators, ensure_ascii=False)
    if rng.random() < 0.4:
        offset = rng.choice([0, len(text), *rng.choices(range(len(text)), k=6)])
        text = (
            text[:offset]
            + rng.choice(["", *"{}[],:\"' \n0-e\\"])
            + text[offset + offset % 2 :]
        )
    return text


def parsed(text: str) -> dict | None:
    try:
        body = json.loads(text)
    except ValueError:
        return None
    return body if isinstance(body, dict) else None


def elements(body: dict, section: str) -> list:
    return body[section] if isinstance(body.get(section), list) else []


def reference_verdict(body: dict | None) -> str:
    def matches_type(value, expected_type: type) -> bool:
        in_range = type(value) is not int or -(2**63) <= value < 2**63
        return value is None or (type(value) is expected_type and in_range)

    def is_valid_element(element, fields: dict[str, type]) -> bool:
        return isinstance(element, dict) and all(
            matches_type(element.get(name), fields[name]) for name in fields
        )

    if body is None:
        return "malformed"
    if not all(elements(body, section) for section in KNOWN_FIELDS):
        return "missing_array"
    checks = (
        is_valid_element(element, fields)
        for name, fields in KNOWN_FIELDS.items()
        for element in body[name]
    )
    return "valid" if all(checks) else "bad_value"


def extract_field_types(body: dict) -> set[tuple[str, str, str]]:
    sections = {"document": [body]} | {
        name: elements(body, name) for name in KNOWN_FIELDS
    }
    return {
        (section, field, JSON_TYPES[type(value)])
        for section, members in sections.items()
        for member in members
        if isinstance(member, dict)
        for field, value in member.items()
    }


@pytest.fixture(scope="module")
def payloads() -> list[str]:
    rng = Random(5)
    return [random_payload(rng) for _ in range(5_000)]


@pytest.fixture
def documents(spark, payloads):
    records = [
        document(n, "2026-05-09", payload=text) for n, text in enumerate(payloads)
    ]
    return make_df(spark, LEAGUE_DOCUMENT_SCHEMA, records).checkpoint()


def test_validation_matches_reference_parser(documents, payloads):
    verdicts = collect_sorted_rows(validate_documents(documents), "fetch_id", "verdict")
    mismatches = [
        (verdict, payloads[n])
        for n, verdict in verdicts
        if verdict != reference_verdict(parsed(payloads[n]))
    ]
    assert mismatches == []
    assert (
        len(verdicts) == len(payloads)
        and len({verdict for _, verdict in verdicts}) == 4
    )


def test_schema_drift_matches_reference_parser(documents, payloads):
    bodies = filter(None, map(parsed, payloads))
    expected = Counter(field for body in bodies for field in extract_field_types(body))
    drift = collect_sorted_rows(
        payload_schema_drift(documents), "section", "field", "json_type", "documents"
    )
    assert {tuple(field): count for *field, count in drift} == expected

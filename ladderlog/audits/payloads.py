"""Audits of API payloads: schema drift and mismatches between standings and league entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.strict_json import is_object
from ladderlog.schemas import LEAGUE_KEY

_FETCH_COLUMNS = ["fetch_id", "fetched_at"]
_ARRAY_SECTIONS = ["standings", "league_entries"]

# Parsed as text, the string "1" and the number 1 are indistinguishable. Emptying all string values
# first (but not keys) lets the type of any value be inferred from its first character.
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_KEY_OR_STRING_VALUE = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")'
# Zeroing numbers as well makes most array elements identical, so they deduplicate before parsing.
_UP_TO_NEXT_NUMBER = rf'\G(?<before>(?:[^"\d-]++|"{_STRING_BODY}")*+)[\d-][\d.eE+-]*+'
_TYPE_BY_FIRST_CHARACTER = {
    "": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def payload_schema_drift(documents: DataFrame) -> DataFrame:
    """Return the fetch count and the first and last seen times for each field and JSON type.

    Covers the keys of every well-formed document, valid or not, and of the objects in its arrays.
    """
    masked_payload = F.regexp_replace("payload", _KEY_OR_STRING_VALUE, "$1$2$3")
    masked_documents = documents.filter(
        (F.col("http_status") == 200) & is_object("payload")
    ).withColumn(
        "outline", F.regexp_replace(masked_payload, _UP_TO_NEXT_NUMBER, "${before}0")
    )
    sections = {"document": F.array("outline")} | {
        name: F.from_json("outline", f"{name} array<string>")[name]
        for name in _ARRAY_SECTIONS
    }
    elements_by_section = F.map_from_arrays(
        F.lit(list(sections)), F.array(*sections.values())
    )
    # Non-object elements parse as null, so they contribute no fields.
    field_map = F.from_json("element", "map<string, string>")
    return (
        masked_documents.select(
            *_FETCH_COLUMNS, F.explode(elements_by_section).alias("section", "elements")
        )
        .select(
            *_FETCH_COLUMNS,
            "section",
            F.explode(F.array_distinct("elements")).alias("element"),
        )
        .select(
            *_FETCH_COLUMNS, "section", F.explode(field_map).alias("field", "value")
        )
        .select(
            *_FETCH_COLUMNS,
            "section",
            "field",
            _infer_json_type(F.col("value")).alias("json_type"),
        )
        .distinct()
        .groupBy("section", "field", "json_type")
        .agg(
            F.count("*").alias("documents"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _infer_json_type(value: Column) -> Column:
    json_type = F.when(value.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(F.substring(value, 1, 1) == first_char, type_name)
    return json_type.otherwise("number")


def entry_mismatches(documents: DataFrame) -> DataFrame:
    """Return teams not listed exactly once in both the standings and entries of a parsed document.

    These explain log anomalies: a missing entry leaves a team unnamed, and a duplicate entry
    duplicates its row.
    """
    ids_by_section = F.create_map(
        F.lit(True),
        F.col("standings.league_entry"),
        F.lit(False),
        F.col("league_entries.id"),
    )
    fetch_key = ["fetch_id", *LEAGUE_KEY]
    id_arrays = documents.select(
        *fetch_key, F.explode(ids_by_section).alias("is_standing", "ids")
    ).distinct()
    team_counts = (
        id_arrays.withColumn("league_entry", F.explode(F.array_compact("ids")))
        .groupBy(*fetch_key, "league_entry")
        .agg(
            F.count_if("is_standing").alias("standings"),
            F.count_if(~F.col("is_standing")).alias("entries"),
        )
    )
    return team_counts.filter((F.col("standings") != 1) | (F.col("entries") != 1))

"""Strict JSON parsing.

By default, Spark accepts single quotes and NaN, ignores trailing content after the first value,
and coerces any value to a string for string fields. Validation must detect all of these cases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderlog.functions import ColumnOrName, to_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(text: ColumnOrName, fields: str) -> Column:
    """Parse `text` into a struct of `fields`; null unless it is one JSON object of that schema.

    Extra fields are ignored. The text is parsed once wrapped in braces and once in brackets to
    reject trailing content: only whitespace can follow a value and leave both forms well-formed.
    """
    wrapped_object = F.concat(F.lit('{"body":'), text, F.lit("}"))
    wrapped_array = F.concat(F.lit("["), text, F.lit("]"))
    parsed = F.from_json(
        wrapped_object, f"body struct<{fields}>, corrupt string", _STRICT_JSON_OPTIONS
    )
    # Bind the result to a lambda variable so that reading both fields parses the JSON only once.
    body = F.transform(
        F.array(parsed), lambda x: F.when(x["corrupt"].isNull(), x["body"])
    )[0]
    return F.when(F.json_array_length(wrapped_array) == 1, body)


def is_object(text: ColumnOrName) -> Column:
    """Check whether `text` is exactly one complete JSON object; never null."""
    return parse_object(text, "any_field string").isNotNull()


def has_non_empty_array(text: ColumnOrName, field: str) -> Column:
    """Check whether `field` is a non-empty array in the JSON object `text`; never null."""
    elements = parse_object(text, f"{field} array<string>")[field]
    return F.coalesce(F.array_size(elements) > 0, F.lit(False))


def is_string_or_null(variant: ColumnOrName) -> Column:
    """Check whether a field parsed as a variant is a JSON string, null or missing."""
    return to_column(variant).isNull() | F.schema_of_variant(variant).isin(
        "STRING", "VOID"
    )

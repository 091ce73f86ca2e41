"""Parse JSON responses from the position source.

A response has the form ``{"time": ..., "states": [vector, ...]}``. Each vector is a mixed-type
array whose element n maps to column n of the report schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, StringType

from airstrata.functions.values import ColumnOrName, to_column

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

POLL_OUTCOMES = ("ok", "empty", "rate_limited", "error")

_LONG_NUMBER_OPTIONS = {"maxNumLen": "1000000"}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    **_LONG_NUMBER_OPTIONS,
}
# Matches the rest of a JSON string after its opening quote.
_STRING_TAIL_PATTERN = r"""((?:[^"\\]++|\\.)*+"?)"""
_DECIMAL_OVERFLOW_PATTERN = r"\d{39}"
# Java also parses "12d", "1f" and "0x1p3" as numbers.
_JAVA_ONLY_NUMBER_PATTERN = r"[xX]|[\d.][dDfF]"


def parse_response(
    status: ColumnOrName = "status", body: ColumnOrName = "body"
) -> Column:
    """Parse the body of a successful poll for :func:`poll_outcome` and :func:`extract_states`.

    Variant parsing rounds numbers of over 38 digits and fails entirely on an object with duplicate keys.
    The rare bodies that could contain either are parsed as strings, then converted to variants per value.
    """
    body = F.when(to_column(status) == HTTP_OK, to_column(body))
    is_variant_safe = (F.locate("{", body, 2) == 0) & ~body.rlike(
        _DECIMAL_OVERFLOW_PATTERN
    )
    # Parsed as strings, "1" and 1 are indistinguishable, so prefix every JSON string with a marker first.
    as_text = _parse_body(
        F.regexp_replace(body, f'"{_STRING_TAIL_PATTERN}', "\"'$1"),
        "`'states`: ARRAY<STRING>",
    )
    fallback = F.transform(F.array(as_text), _convert_states_to_variants)[0]
    return F.when(
        is_variant_safe, _parse_body(body, "states: ARRAY<VARIANT>")
    ).otherwise(fallback)


def _parse_body(body: Column, states_ddl: str) -> Column:
    """Parse a body wrapped in an envelope, since Spark otherwise ignores content after the first value.

    A body cannot spoof the closing sentinel: it has either no second object or only marker-prefixed keys.
    """
    envelope = F.concat(F.lit('{"replies":['), body, F.lit(',{"closed":true}]}'))
    return F.from_json(
        envelope,
        f"replies ARRAY<STRUCT<{states_ddl}, closed: BOOLEAN>>, damage STRING",
        _STRICT_JSON_OPTIONS,
    )


def _convert_states_to_variants(as_text: Column) -> Column:
    def convert(response: Column) -> Column:
        states = F.transform(response["'states"], _vector_from_text)
        return F.when(
            response.isNotNull(),
            F.struct(states.alias("states"), response["closed"].alias("closed")),
        )

    return F.struct(
        F.transform(as_text["replies"], convert).alias("replies"),
        as_text["damage"].alias("damage"),
    )


def _vector_from_text(marked: Column) -> Column:
    """Convert a ``states`` element with marker-prefixed strings to a variant; null if not an array."""

    def to_json_literal(value: Column) -> Column:
        json_string = F.btrim(
            F.to_json(F.array(F.substr(value, F.lit(2)))), F.lit("[]")
        )
        unmarked = F.regexp_replace(value, f"\"'{_STRING_TAIL_PATTERN}", '"$1')
        return (
            F.when(value.isNull(), "null")
            .when(value.startswith("'"), json_string)
            .when(
                value.rlike(rf"^-?{_DECIMAL_OVERFLOW_PATTERN}\d*$"),
                F.concat(F.lit('"'), value, F.lit('"')),
            )
            .when(F.try_parse_json(unmarked).isNull(), "{}")
            .otherwise(unmarked)
        )

    values = F.transform(
        F.from_json(marked, "ARRAY<STRING>", _LONG_NUMBER_OPTIONS), to_json_literal
    )
    return F.try_parse_json(F.concat(F.lit("["), F.array_join(values, ","), F.lit("]")))


def _is_valid_response(parsed: Column) -> Column:
    """Check that the body is one complete JSON object whose ``states`` is an array, null or missing."""
    responses = parsed["replies"]
    is_single_object = (F.size(responses) == 2) & F.get(responses, 0).isNotNull()
    return parsed["damage"].isNull() & is_single_object & F.get(responses, 1)["closed"]


def extract_states(parsed: ColumnOrName) -> Column:
    """Return the elements of ``states`` as variants, or null if the response is invalid."""
    parsed = to_column(parsed)
    return F.when(_is_valid_response(parsed), F.get(parsed["replies"], 0)["states"])


def poll_outcome(status: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Classify a poll as one of :data:`POLL_OUTCOMES`. Only an ``ok`` poll has any states."""
    return (
        F.when(to_column(status) == HTTP_TOO_MANY_REQUESTS, "rate_limited")
        .when(F.size(extract_states(parsed)) > 0, "ok")
        .when(_is_valid_response(to_column(parsed)), "empty")
        .otherwise("error")
    )


def get_raw_value(vector: ColumnOrName, index: int) -> Column:
    """Return the JSON value at ``index`` in a state vector, or null if out of bounds."""
    return F.try_variant_get(vector, f"$[{index}]", "variant")


def is_vector(state: ColumnOrName) -> Column:
    """Check whether a ``states`` element is an array, inspecting its schema only if index 0 is absent."""
    return get_raw_value(state, 0).isNotNull() | F.schema_of_variant(state).startswith(
        "ARRAY"
    )


def get_typed_value(vector: ColumnOrName, index: int, data_type: DataType) -> Column:
    """Cast the value at ``index`` in a state vector to ``data_type``; null if missing or not castable.

    Numeric types accept numbers, numeric strings and booleans. Integral types truncate fractional
    numbers toward zero but reject fractional strings. Arrays and objects are not cast to strings.
    """

    def try_get_as(type_name: str) -> Column:
        return F.try_variant_get(vector, f"$[{index}]", type_name)

    converted = try_get_as(data_type.simpleString())
    if isinstance(data_type, FractionalType):
        return F.when(~try_get_as("string").rlike(_JAVA_ONLY_NUMBER_PATTERN), converted)
    if not isinstance(data_type, StringType):
        return converted
    return F.when(
        try_get_as("array<variant>").isNull()
        & try_get_as("map<string,variant>").isNull(),
        converted,
    )

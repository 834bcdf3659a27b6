"""Strict decoding and encoding of JSON payloads.

Each payload is parsed once into string fields. It is only parsed again to resolve the few ambiguous
values, such as numbers that the parser may have reformatted.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    when,
)

_PARSER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,3})?\z"
# Random, so producers cannot guess it and it will not appear in a payload.
_SENTINEL = secrets.token_hex(8)
# Group 1 is everything up to the next number outside a string; group 2 is that number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|-(?!\d)|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
)
_MAYBE_REFORMATTED_PATTERN = r'\A(?:[\[{]|0\z|-?\d+\.\d|"?-?Infinity)'
_MAYBE_NON_STRING_PATTERN = r'\A(?:[\[{"\d+-]|true\z|false\z|NaN\z|I)'


def with_json_body(df: DataFrame, payload: Column, *fields: str) -> DataFrame:
    """Add a ``body`` struct containing the payload's ``fields`` as strings.

    ``body`` is null unless the payload is a single UTF-8 JSON object. ``from_json`` ignores
    anything after the first value, so the payload is wrapped in an array between two sentinels.
    Both sentinels end up in the expected positions only if the payload is exactly one value.
    """
    text = payload.cast("string")
    sentinel_json = f'{{"_seal":"{_SENTINEL}"}}'
    wrapped = concat(
        lit(f'{{"all":[{sentinel_json},'), text, lit(f",{sentinel_json}]}}")
    )
    fields_ddl = ", ".join(f"`{name}` string" for name in (*fields, "_seal"))
    schema = f"all array<struct<{fields_ddl}>>, broken string"
    parsed = from_json(when(is_valid_utf8(text), wrapped), schema, _PARSER_OPTIONS)
    first, body, last = (get("body.all", index) for index in range(3))
    is_valid = (
        col("body.broken").isNull()
        & (first["_seal"] == _SENTINEL)
        & (last["_seal"] == _SENTINEL)
    )
    return df.withColumn("body", prevent_inlining(parsed)).withColumn(
        "body", when(is_valid, body)
    )


def prevent_inlining(expression: Column) -> Column:
    """Wrap an expensive expression so the optimizer cannot inline it into downstream filters."""
    return explode(array(expression))


def text_field(name: str, payload: Column) -> Column:
    """Return a ``body`` field as text: the content of a string, or the JSON of any other value.

    Numbers keep their original formatting, whereas the parser would normalize 1.50 to 1.5.
    """
    value = col("body")[name]
    quoted = regexp_replace(
        payload.cast("string"), _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"'
    )
    tagged_value = from_json(quoted, f"`{name}` string")[name]
    raw_value = regexp_replace(tagged_value, f'"?{_SENTINEL}([^"]*)"?', "$1")
    return when(value.rlike(_MAYBE_REFORMATTED_PATTERN), raw_value).otherwise(value)


def string_field(name: str, payload: Column) -> Column:
    """Return a ``body`` field if it is a JSON string, otherwise null."""
    value = col("body")[name]
    return when(
        ~value.rlike(_MAYBE_NON_STRING_PATTERN) | _is_json_string(name, payload), value
    )


def boolean_field(name: str, payload: Column) -> Column:
    """Return a ``body`` field if it is an unquoted ``true`` or ``false``, otherwise null."""
    value = _non_string_field(name, payload, '"true"', '"false"')
    return when(value.isin("true", "false"), col("body")[name] == "true")


def array_field(name: str, payload: Column) -> Column:
    """Return the JSON text of a ``body`` field if it is an array, otherwise null."""
    return when(
        col("body")[name].startswith("["), _non_string_field(name, payload, '"[')
    )


def as_number(value: Column) -> Column:
    """Cast a number or decimal string to double, returning null for anything else."""
    return when(value.rlike(_DECIMAL_PATTERN), value.try_cast("double"))


def as_whole_number(value: Column) -> Column:
    """Like ``as_number``, but cast integral values to bigint: 12.0 is 12 and 12.5 is null."""
    decimal_value = value.try_cast("decimal(38,18)")
    integer_value = when(decimal_value % 1 == 0, decimal_value.try_cast("bigint"))
    return when(value.rlike(r"\A-?\d{1,18}\z"), value.try_cast("bigint")).when(
        value.rlike(_DECIMAL_PATTERN), integer_value
    )


def to_payload(*fields: Column) -> Column:
    """Serialize the fields as a UTF-8 JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def _non_string_field(name: str, payload: Column, *string_markers: str) -> Column:
    """Return a ``body`` field, or null if it is a JSON string.

    The type is only checked if the payload contains a Unicode escape or one of ``string_markers``,
    since a string cannot otherwise be mistaken for the expected type.
    """
    text = payload.cast("string")
    is_ambiguous = text.contains("\\u")
    for marker in string_markers:
        is_ambiguous |= text.contains(marker)
    return when(~(is_ambiguous & _is_json_string(name, payload)), col("body")[name])


def _is_json_string(name: str, payload: Column) -> Column:
    variant = from_json(payload.cast("string"), f"`{name}` variant")[name]
    return schema_of_variant(variant).eqNullSafe("STRING")

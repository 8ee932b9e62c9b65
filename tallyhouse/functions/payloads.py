"""Strict parsing and lossless serialization of JSON payloads.

By default, ``from_json`` ignores content after the first value, accepts single quotes and parses
the string ``"NaN"`` as a number. None of these should be accepted in a valid event.
"""

import re
from collections.abc import Mapping, Sequence
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.predicates import is_finite

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "broken",
}

# The variant types accepted for each scalar SQL type.
_SCALAR_KINDS = {
    "int": ("BIGINT",),
    "bigint": ("BIGINT",),
    "double": ("BIGINT", "DECIMAL", "DOUBLE"),
    "boolean": ("BOOLEAN",),
}
FIELD_TYPES = ("string", "timestamp", *_SCALAR_KINDS)

# Key of the sentinel object appended to each payload. Producers cannot predict it, so a payload
# cannot bypass validation by closing the wrapper array itself.
_SENTINEL = f"_{token_hex(6)}"

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
# Group 1 captures everything before the next number outside a string; group 3 captures the number.
_NEXT_NUMBER_PATTERN = rf"""\G((?:{_STRING_LITERAL}|[^"\dNI+-])*+)([\w.+-]++)"""
# Matches a newline followed by a number that the parser may have reformatted, or by an array or
# object that may contain one.
_REFORMATTED_VALUE_PATTERN = r"""\n(?:-?\d+\.\d|0\n|"-?(?:NaN|Infinity)"|[\[{])"""


def _parse_array_wrapped(text: Column, object_type: str) -> Column:
    """Parse ``text`` as the first element of an array, so trailing content is a syntax error."""
    wrapped = F.concat(F.lit('{"items":['), text, F.lit(',{"' + _SENTINEL + '":""}]}'))
    return F.from_json(
        wrapped, f"items array<{object_type}>, broken string", _STRICT_JSON_OPTIONS
    )


def parse_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse ``fields`` (name to SQL type) from JSON, for use with :func:`valid_object_or_null`."""
    ddl = ", ".join(
        f"`{name}` {dtype}" for name, dtype in {**fields, _SENTINEL: "string"}.items()
    )
    return _parse_array_wrapped(text, f"struct<{ddl}>")


def valid_object_or_null(parsed: Column) -> Column:
    """Return the parsed object, or null if the input was not exactly one JSON object."""
    items = parsed["items"]
    is_valid = parsed["broken"].isNull() & F.get(items, 1)[_SENTINEL].isNotNull()
    return F.when(is_valid, F.get(items, 0))


def wire_type(field_type: str) -> str:
    """Return the type to parse a field as, so that :func:`cast_variant_strict` can validate it."""
    return "variant" if field_type in _SCALAR_KINDS else "string"


def cast_variant_strict(value: Column, field_type: str) -> Column:
    """Cast a variant to ``field_type``, returning null if its JSON type does not match.

    For example, the string ``"1"`` is not coerced to a number.
    """
    variant_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        variant_type.isin(*_SCALAR_KINDS[field_type]), value.try_cast(field_type)
    )


def mark_numbers(text: Column, record: Column, field_names: Sequence[str]) -> Column:
    """Wrap each number in a sentinel-delimited string, for use with :func:`get_verbatim_field`.

    The parser round-trips numbers through a double, even in string fields. Return null, at
    negligible cost, unless one of ``field_names`` appears to have been reformatted this way. Also
    return null if one of those keys is duplicated, since reparsing would pick a different value.
    """
    values = F.concat_ws(
        "\n", F.lit(""), *[record[name] for name in field_names], F.lit("")
    )
    key_pattern = "|".join(map(re.escape, field_names))
    has_duplicate_key = text.rlike(rf'(?s)"({key_pattern})"\s*:.*"\1"\s*:')
    marked_json = F.regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}<$3>{_SENTINEL}"'
    )
    return F.when(
        values.rlike(_REFORMATTED_VALUE_PATTERN) & ~has_duplicate_key, marked_json
    )


def get_verbatim_field(record: Column, marked_json: Column, name: str) -> Column:
    """Return a string field with its original number formatting, e.g. ``1.10`` and not ``1.1``."""
    reparsed = F.get_json_object(marked_json, f"$['{name}']")
    return F.coalesce(
        F.regexp_replace(reparsed, f'"?{_SENTINEL}<|>{_SENTINEL}"?', ""), record[name]
    )


def parse_members(text: Column) -> Column:
    """Like :func:`parse_object`, but for an object with unknown keys; see :func:`object_shape`.

    Every string literal is prefixed with ``s`` to distinguish ``"true"`` from ``true`` after both
    have been parsed as strings.
    """
    return _parse_array_wrapped(
        F.regexp_replace(text, _STRING_LITERAL, '"s$1"'), "map<string, string>"
    )


def object_shape(members: Column) -> Column:
    """Return an object's shape: its ``keys`` and the first character of each value (``initials``).

    Most payloads share a small number of shapes.
    """
    first_chars = F.transform(
        F.map_values(members), lambda value: F.substring(value, 1, 1)
    )
    return F.struct(F.map_keys(members).alias("keys"), first_chars.alias("initials"))


def member_types(shape: Column) -> Column:
    """Infer ``(field_name, json_type)`` per key of a shape. Duplicate keys use their last type."""
    keys = F.reverse(shape["keys"])
    first_chars = F.reverse(shape["initials"])

    def infer_field_type(key: Column) -> Column:
        first_char = F.element_at(first_chars, F.array_position(keys, key).cast("int"))
        json_type = (
            F.when(first_char == "s", "string")
            .when(first_char.isNull(), "null")
            .when(first_char.isin("t", "f"), "boolean")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .otherwise("number")
        )
        return F.struct(
            F.substr(key, F.lit(2)).alias("field_name"), json_type.alias("json_type")
        )

    return F.transform(F.array_distinct(keys), infer_field_type)


def to_json_line(record: Column, number_field: str) -> Column:
    """Serialize a struct as a single line of JSON, including null fields.

    Spark quotes NaN and infinity, which would be read back as strings, so they are unquoted in
    ``number_field``. Quotes inside string values are escaped, so the pattern cannot match there.
    """
    text = F.to_json(record, {"ignoreNullFields": "false"})
    unquoted = F.regexp_replace(text, f'(,"{number_field}":)"(NaN|-?Infinity)"', "$1$2")
    return F.when(is_finite(number_field), text).otherwise(unquoted)

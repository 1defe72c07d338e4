"""Strict, type-preserving JSON parsing.

Spark's JSON functions ignore anything after the first value, and return the same string for the
number ``7`` and the string ``"7"``. Its variant type rejects duplicate field names and doesn't
preserve field order. Loading untyped records requires exact handling of all these cases.

To preserve types, every JSON string is prefixed with a space marker before parsing. A parsed value
is a *cell*: null for JSON null, the marker plus the decoded text for a string, and JSON text for
anything else. The first character identifies the type. An object is a map of cells and an array is
an array of cells. Access them only through this module's functions, which strip the marker.

There is no limit on nesting depth, or on the length of a field name or number: input that exceeds
Spark's parser limits falls back to :mod:`landfall.functions.json_oversize`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

from landfall.functions import json_oversize as oversize
from landfall.functions.columns import ColumnOrName, as_column, let
from landfall.functions.dates import parse_iso_date

_STRING_MARKER = " "
_OBJECT_TYPE = "map<string, string>"
_ARRAY_TYPE = "array<string>"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A[^ tf{\[]"
_NON_BRACKET_PATTERN = r'"[^"]*"|[^"{}\[\]]+'
_INVALID_ESCAPE_PATTERN = r"\\u(?![0-9a-fA-F]{4})"
_UNQUOTED_NUMBER_PATTERN = r'\G((?:"[^"]*"|[^"0-9-])*+)([0-9.eE+-]+)'
_MAX_DIGITS = str(2**31 - 1)
_UNLIMITED_NUMBER_OPTIONS = {"maxNumLen": _MAX_DIGITS}
_STRICT_JSON_OPTIONS = {
    **_UNLIMITED_NUMBER_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_object(text: ColumnOrName) -> Column:
    """Parse exactly one JSON object into a map of cells in field order; return null for other input.

    If a field name is duplicated, the last occurrence is kept.
    """
    marked = _mark_strings(text)
    return _fields(
        _parse_strict(marked, _OBJECT_TYPE),
        F.when(oversize.is_oversize_container(marked, "{"), marked),
    )


def is_object(text: ColumnOrName) -> Column:
    """Check whether :func:`parse_object` would accept the text. Cheaper, as no values are materialized."""
    marked = _mark_strings(text)
    return F.isnotnull(
        _parse_strict(marked, "struct<>")
    ) | oversize.is_oversize_container(marked, "{")


def parse_array(text: ColumnOrName) -> Column:
    """Parse exactly one JSON array into an array of cells; return null for other input."""
    marked = _mark_strings(text)
    return _elements_with_fallback(
        _parse_strict(marked, _ARRAY_TYPE),
        F.when(oversize.is_oversize_container(marked, "["), marked),
    )


def parse_value(text: ColumnOrName) -> Column:
    """Parse a well-formed JSON value of any type into a cell."""
    return let(
        F.concat(F.lit("["), text, F.lit("]")),
        lambda array_json: F.get(parse_array(array_json), 0),
    )


def parse_lossless_cell(text: ColumnOrName) -> Column:
    """Convert a well-formed object or array to a cell, preserving full precision instead of rounding to doubles.

    Each number is quoted without the string marker, so the parser passes it through verbatim.
    """
    return F.regexp_replace(
        F.btrim(_mark_strings(text), F.lit(" \t\r\n")),
        _UNQUOTED_NUMBER_PATTERN,
        '$1"$2"',
    )


def get_field(fields: ColumnOrName, name: Column | str) -> Column:
    """Look up a field's cell by exact name, returning null if it is missing."""
    key = F.lit(_STRING_MARKER + name) if isinstance(name, str) else field_key(name)
    return F.try_element_at(fields, key)


def field_key(name: Column) -> Column:
    """Convert a field name to its map key in a parsed object."""
    return F.concat(F.lit(_STRING_MARKER), name)


def field_name(key: ColumnOrName) -> Column:
    """Convert a parsed object's map key back to the field name."""
    return _strip_marker(key)


def kind(cell: ColumnOrName) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``object`` or ``array``; null for null input."""
    return _infer_type_from_first_char(cell, "object", "array", F.lit("number"))


def infer_cell_type(cell: ColumnOrName) -> Column:
    """Infer the Spark type: ``string``, ``bigint``, ``double``, ``boolean``, ``struct`` or ``array``.

    Returns null for null input.
    """
    number_type = F.nvl2(as_bigint(cell), F.lit("bigint"), F.lit("double"))
    return _infer_type_from_first_char(cell, "struct", "array", number_type)


def is_container(cell: ColumnOrName) -> Column:
    """Check whether a cell is an object or an array."""
    return F.coalesce(F.substring(cell, 1, 1).isin("{", "["), F.lit(False))


def is_integer(cell: ColumnOrName) -> Column:
    """Check whether a cell is an integer literal of any size, with no fraction or exponent."""
    return F.rlike(cell, F.lit(_INTEGER_PATTERN))


def depth(container: ColumnOrName) -> Column:
    """Compute the nesting depth of an object or array, including the top level, without recursion."""
    brackets = F.split(
        F.regexp_replace(
            _normalize_escaped_quotes(container), _NON_BRACKET_PATTERN, ""
        ),
        "",
    )
    step = """(so_far, bracket) -> IF(bracket IN ('{', '['),
                                      array(so_far[0] + 1, greatest(so_far[0] + 1, so_far[1])),
                                      array(so_far[0] - 1, so_far[1]))"""
    return F.call_function("aggregate", brackets, F.expr("array(0, 0)"), F.expr(step))[
        1
    ]


def as_string(cell: ColumnOrName) -> Column:
    """Return the decoded text of a JSON string, or null for other types."""
    return F.when(_starts_with(cell, _STRING_MARKER), _strip_marker(cell))


def as_bigint(cell: ColumnOrName) -> Column:
    """Return an integer literal (no fraction or exponent) as a bigint, or null for other values or on overflow."""
    return F.when(is_integer(cell), as_column(cell).try_cast("bigint"))


def as_double(cell: ColumnOrName) -> Column:
    """Return any JSON number as a double, or null for other types."""
    # The parser emits a quoted "Infinity" for numbers that overflow a double.
    return F.when(
        F.rlike(cell, F.lit(_NUMBER_PATTERN)),
        F.btrim(cell, F.lit('"')).try_cast("double"),
    )


def as_boolean(cell: ColumnOrName) -> Column:
    """Return the value of a JSON boolean, or null for other types."""
    cell = as_column(cell)
    return F.when(cell.isin("true", "false"), _starts_with(cell, "t"))


def as_object(cell: ColumnOrName) -> Column:
    """Return the fields of a nested JSON object, or null for other types."""
    return F.when(
        _starts_with(cell, "{"),
        _fields(
            F.from_json(cell, _OBJECT_TYPE, _UNLIMITED_NUMBER_OPTIONS), as_column(cell)
        ),
    )


def as_array(cell: ColumnOrName) -> Column:
    """Return the elements of a nested JSON array, or null for other types."""
    return F.when(
        _starts_with(cell, "["),
        _elements_with_fallback(
            F.from_json(cell, _ARRAY_TYPE, _UNLIMITED_NUMBER_OPTIONS), as_column(cell)
        ),
    )


def as_type(cell: ColumnOrName, data_type: DataType) -> Column:
    """Return the value as ``data_type``, or null if its JSON representation doesn't match. No coercion is applied."""
    if isinstance(data_type, IntegralType):
        return as_bigint(cell).try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return as_double(cell)
    if isinstance(data_type, BooleanType):
        return as_boolean(cell)
    if isinstance(data_type, StringType):
        return as_string(cell)
    if isinstance(data_type, DateType):
        return parse_iso_date(as_string(cell))
    raise TypeError(f"no JSON value is written as {data_type.simpleString()}")


def as_nested(cell: ColumnOrName, data_type: StructType | ArrayType) -> Column:
    """Convert an object or array to ``data_type``, which must be compatible with it."""
    return _parse_json_as(as_json(cell), data_type)


def scalars_as_struct(fields: ColumnOrName, data_type: StructType) -> Column:
    """Convert an object's scalar fields to a struct of ``data_type``, which must be compatible with them.

    Uses a single pass instead of one :func:`get_field` lookup per field.
    """
    scalars = F.map_filter(
        fields,
        lambda key, cell: ~is_container(cell)
        & (F.octet_length(field_name(key)) <= oversize.PARSER_MAX_NAME_BYTES),
    )
    members = F.transform_values(
        scalars, lambda key, cell: F.concat_ws(":", as_json(key), as_json(cell))
    )
    return _parse_json_as(
        F.concat(F.lit("{"), F.concat_ws(",", F.map_values(members)), F.lit("}")),
        data_type,
    )


def as_json(cell: ColumnOrName) -> Column:
    """Serialize any cell as compact JSON."""
    cell = as_column(cell)
    array_json = F.to_json(F.array(_strip_marker(cell)))
    return F.coalesce(
        F.when(
            _starts_with(cell, _STRING_MARKER),
            F.substr(array_json, F.lit(2), F.length(array_json) - 2),
        ),
        _replace(_normalize_escaped_quotes(cell), '"' + _STRING_MARKER, '"'),
        F.lit("null"),
    )


def as_stored_json(cell: ColumnOrName) -> Column:
    """Serialize like :func:`as_json`, but keep numbers that overflow a double numeric for :func:`parse_value`."""
    normalized = _replace(
        _replace(_normalize_escaped_quotes(cell), '"Infinity"', "1e999"),
        '"-Infinity"',
        "-1e999",
    )
    return let(
        F.when(_starts_with(cell, _STRING_MARKER), as_column(cell)).otherwise(
            normalized
        ),
        as_json,
    )


def as_text(cell: ColumnOrName) -> Column:
    """Return decoded text for strings and JSON text for other values. Nulls are preserved."""
    return F.coalesce(as_string(cell), F.when(F.isnotnull(cell), as_json(cell)))


def canonical(cell: Column) -> Column:
    """Return a canonical string that matches for two cells if and only if their JSON types and values are equal.

    For example, ``7``, ``7.0`` and ``7e0`` match each other but not ``"7"``. Object field order
    is ignored.
    """
    number = as_double(cell)
    return F.coalesce(
        F.when(_starts_with(cell, _STRING_MARKER) | is_integer(cell), cell),
        F.when(
            number == F.rint(number), number.try_cast("decimal(38,0)").cast("string")
        ),
        F.to_json(F.try_parse_json(cell)),
        cell,
    )


def _parse_json_as(json: Column, data_type: DataType) -> Column:
    envelope = F.concat(F.lit('{"value":'), json, F.lit("}"))
    return F.from_json(
        envelope, StructType().add("value", data_type), _UNLIMITED_NUMBER_OPTIONS
    )["value"]


def _mark_strings(text: ColumnOrName) -> Column:
    """Prefix every JSON string with the marker, or return null if the text has an invalid Unicode escape."""
    normalized = _normalize_escaped_quotes(text)
    # The parser checks only the low byte of a hex digit, so it would accept some non-hex characters.
    has_invalid_escape = F.contains(text, F.lit("\\u")) & normalized.rlike(
        _INVALID_ESCAPE_PATTERN
    )
    return F.when(~has_invalid_escape, _replace(normalized, '"', '"' + _STRING_MARKER))


def _parse_strict(marked: Column, ddl: str) -> Column:
    """Parse JSON inside an envelope whose final sentinel field is reached only if there is no trailing content.

    The input can't spoof the sentinel because all of its field names carry the string marker.
    """
    envelope = F.concat(F.lit('{"body":{"value":'), marked, F.lit(',"end":null}}'))

    def unwrap(parsed: Column) -> Column:
        body = parsed["body"]
        is_valid = F.isnull(parsed["error"]) & (
            F.map_keys(body) == F.expr("array('value', 'end')")
        )
        return F.when(is_valid, F.try_element_at(body, F.lit("value")))

    return let(
        F.from_json(
            envelope, f"body map<string, {ddl}>, error string", _STRICT_JSON_OPTIONS
        ),
        unwrap,
    )


def _elements_with_fallback(parsed: Column, valid_json: Column) -> Column:
    """Return the parsed array, falling back to splitting the JSON text if parsing failed."""
    return F.coalesce(parsed, _split_container(valid_json))


def _fields(parsed: Column, valid_json: Column) -> Column:
    """Like :func:`_elements_with_fallback`, but for an object. Keeps the last occurrence of each key."""
    to_entries = F.expr(
        "parts -> transform(parts, (key, n) -> IF(n % 2 = 0, (key, parts[n + 1] AS value), NULL))"
    )
    fallback_entries = F.array_compact(
        F.call_function("transform", F.array(_split_container(valid_json)), to_entries)[
            0
        ]
    )

    def resolve_fields(fields: Column) -> Column:
        has_unique_keys = F.array_size(F.array_distinct(F.map_keys(fields))) == F.size(
            fields
        )
        return F.when(has_unique_keys, fields).otherwise(
            let(
                F.coalesce(F.map_entries(fields), fallback_entries), _deduplicate_fields
            )
        )

    return let(parsed, resolve_fields)


def _split_container(valid_json: Column) -> Column:
    to_cell_sql = f"""text -> IF(left(text, 1) IN ('{{', '['), text,
                          from_json('[' || text || ']', '{_ARRAY_TYPE}', map('maxNumLen', '{_MAX_DIGITS}'))[0])"""
    return F.call_function(
        "transform", oversize.split_members(valid_json), F.expr(to_cell_sql)
    )


def _normalize_escaped_quotes(text: ColumnOrName) -> Column:
    """Rewrite escaped quotes and backslashes as Unicode escapes, so every remaining double quote delimits a string."""
    return _replace(_replace(text, r"\\", r"\u005c"), r"\"", r"\u0022")


def _deduplicate_fields(entries: Column) -> Column:
    def keep_last(reversed_keys: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: F.array_position(reversed_keys, entry["key"])
            == F.size(entries) - i,
        )

    return F.map_from_entries(let(F.reverse(entries["key"]), keep_last))


def _infer_type_from_first_char(
    cell: ColumnOrName, object_type: str, array_type: str, number_type: Column
) -> Column:
    first_char = F.substring(cell, 1, 1)
    return (
        F.when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", object_type)
        .when(first_char == "[", array_type)
        .when(first_char.isin("t", "f"), "boolean")
        .when(F.isnotnull(cell), number_type)
    )


def _starts_with(cell: ColumnOrName, prefix: str) -> Column:
    return F.startswith(cell, F.lit(prefix))


def _replace(text: ColumnOrName, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _strip_marker(text: ColumnOrName) -> Column:
    return F.substr(text, F.lit(len(_STRING_MARKER) + 1))

"""Validate and split JSON that exceeds Spark's parser limits.

Spark's parser fails at about 1,000 levels of nesting and on field names over 50,000 characters, and neither
limit is configurable. These expressions have no such limits but are much slower, so
:mod:`landfall.functions.json_cells` uses them only as a fallback for long input that the parser rejects.

Input must be normalized: every double quote must open or close a string, and no backslash may be escaped by
another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Within these limits, the parser's result is authoritative and no fallback is needed.
PARSER_MAX_DEPTH = 990
PARSER_MAX_NAME_BYTES = 49_000

# Reduce JSON to a structural outline: 0 for a scalar or empty container, ( for an opening brace and its first
# key, and ; for a comma and the following key. Malformed content remains and makes the outline invalid.
_OUTLINE_REPLACEMENTS = (
    ("S", "T"),
    (r'"(?:[^"\\\x00-\x1f]|\\[/bfnrt]|\\u[0-9a-fA-F]{4})*+"', "S"),
    (r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null", "0"),
    (r"[ \t\r\n]+", ""),
    (r"[(;]", "T"),
    (r"\{S:", "("),
    (r",S:", ";"),
    (r"S|\{\}|\[\]", "0"),
)

# Values and separators must alternate. For bracket matching, a separator closes and reopens its bracket type.
_IS_VALID_OUTLINE_SQL = r"""
    outline -> outline RLIKE r'\A[(\[]*+0[\]}]*+(?:[,;][(\[]*+0[\]}]*+)*+\z' AND '' <=> aggregate(
        split(replace(replace(outline, ',', ']['), ';', '}('), ''),
        '',
        (awaited, sign) -> CASE WHEN sign = '0' THEN awaited
                                WHEN sign = '(' THEN '}' || awaited
                                WHEN sign = '[' THEN ']' || awaited
                                WHEN startswith(awaited, sign) THEN substr(awaited, 2) END)
"""

_SPLIT_MEMBERS_SQL = r"""
    bytes -> aggregate(
        regexp_extract_all(string(bytes), r'"[^"]*"|[^"{}\[\],:]+|.', 0),
        named_struct('depth', 0, 'passed', 0, 'cuts', CAST(array() AS ARRAY<INT>)),
        (scan, token) -> named_struct(
            'depth', scan.depth + int(token IN ('{', '[')) - int(token IN ('}', ']')),
            'passed', scan.passed + octet_length(token),
            'cuts', IF(scan.depth = 0 AND token IN ('{', '[') OR scan.depth = 1 AND token IN (',', ':', '}', ']'),
                       scan.cuts || array(scan.passed + 1),
                       scan.cuts)),
        scan -> transform(
            slice(scan.cuts, 2, size(scan.cuts)),
            (cut, n) -> btrim(string(substr(bytes, scan.cuts[n] + 1, cut - scan.cuts[n] - 1)), ' \t\r\n')))
"""


def is_oversize_container(text: Column, open_bracket: str) -> Column:
    """Check whether the text is one JSON value starting with ``open_bracket``, long enough to exceed parser limits."""
    outline_sql = reduce(
        lambda sql, rule: f"regexp_replace({sql}, r'{rule[0]}', '{rule[1]}')",
        _OUTLINE_REPLACEMENTS,
        "text",
    )
    is_candidate = rf"octet_length(text) > {2 * PARSER_MAX_DEPTH} AND text RLIKE r'\A\s*\{open_bracket}'"
    return _apply(
        _IS_VALID_OUTLINE_SQL,
        _apply(f"text -> IF({is_candidate}, {outline_sql}, '')", text),
    )


def split_members(container: Column) -> Column:
    """Split well-formed JSON into the raw text of an array's elements or an object's alternating keys and values."""
    return F.array_remove(_apply(_SPLIT_MEMBERS_SQL, container.cast("binary")), "")


def _apply(lambda_sql: str, value: Column) -> Column:
    return F.call_function("transform", F.array(value), F.expr(lambda_sql))[0]

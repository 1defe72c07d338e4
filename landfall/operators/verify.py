"""Reconcile a source table with its published copy (the target).

Tables are compared as multisets of rows: order is ignored and duplicates count. Null equals null,
NaN equals NaN and -0.0 equals 0.0. Both sides go through one aggregation instead of a join, so
duplicate rows are combined before the shuffle and a skewed key cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import (
    ColumnOrName,
    any_null,
    count_rows,
    floor_div,
    quote_identifier,
    quote_identifiers,
    require_same_columns,
)
from landfall.functions.fingerprint import fingerprint, row_hash

_MISSING_ROWS_EXPR = (
    "ifnull(sum(greatest(source_copies - landed_copies, 0)), 0) AS missing_rows"
)
_UNEXPECTED_ROWS_EXPR = (
    "ifnull(sum(greatest(landed_copies - source_copies, 0)), 0) AS unexpected_rows"
)


def union_with_source_flag(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union the two tables, adding an ``_in_source`` flag that marks the source rows.

    Column names and types must match, since the union would otherwise hide a type change.
    """
    require_same_columns(source.schema, target.schema)
    return source.selectExpr("*", "true AS _in_source").unionByName(
        target.selectExpr("*", "false AS _in_source")
    )


def count_row_occurrences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each distinct row of either table with its ``source_copies`` and ``landed_copies`` counts."""
    return (
        union_with_source_flag(source, target)
        .groupBy(quote_identifiers(source.columns))
        .agg(
            F.expr("count_if(_in_source) AS source_copies"),
            F.expr("count_if(NOT _in_source) AS landed_copies"),
        )
    )


def diff_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, labeled ``missing`` or ``unexpected`` in the target."""
    diff_df = count_row_occurrences(source, target).filter(
        "source_copies <> landed_copies"
    )
    return diff_df.selectExpr(
        "*", "IF(source_copies > landed_copies, 'missing', 'unexpected') AS problem"
    )


def count_differences_by(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count missing and unexpected rows grouped by ``columns``, omitting groups with no differences."""
    diff_df = diff_rows(source, target)
    return diff_df.groupBy(quote_identifiers(columns)).agg(
        F.expr(_MISSING_ROWS_EXPR), F.expr(_UNEXPECTED_ROWS_EXPR)
    )


def summarize_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return a single row with the source, target, missing and unexpected row counts."""
    return count_row_occurrences(source, target).selectExpr(
        "ifnull(sum(source_copies), 0) AS source_rows",
        "ifnull(sum(landed_copies), 0) AS landed_rows",
        _MISSING_ROWS_EXPR,
        _UNEXPECTED_ROWS_EXPR,
    )


def compare_groups(
    source: DataFrame, target: DataFrame, group: ColumnOrName
) -> DataFrame:
    """Return each group's source and target row counts, and whether its rows match exactly."""
    return (
        count_row_occurrences(source, target)
        .groupBy(group)
        .agg(
            F.expr("sum(source_copies) AS source_rows"),
            F.expr("sum(landed_copies) AS landed_rows"),
            F.expr("bool_and(source_copies = landed_copies) AS is_match"),
        )
    )


def compare_fingerprints(
    source: DataFrame, target: DataFrame, group: ColumnOrName
) -> DataFrame:
    """Return each group's source and target row counts and fingerprints, and whether they match.

    Only a few aggregates per group are shuffled. Equal groups always match, and the probability
    of a false match is about 2**-64.
    """
    hashed_df = union_with_source_flag(source, target).withColumn(
        "_hash", row_hash(source.schema)
    )
    sides_df = hashed_df.selectExpr(
        "*",
        "IF(_in_source, _hash, NULL) AS _source",
        "IF(_in_source, NULL, _hash) AS _landed",
    )
    fingerprints_df = sides_df.groupBy(group).agg(
        F.count("_source").alias("source_rows"),
        F.count("_landed").alias("landed_rows"),
        fingerprint("_source").alias("source_fingerprint"),
        fingerprint("_landed").alias("landed_fingerprint"),
    )
    return fingerprints_df.selectExpr(
        "*",
        "source_rows = landed_rows AND source_fingerprint <=> landed_fingerprint AS is_match",
    )


def locate_mismatches(
    source: DataFrame, target: DataFrame, key: str, widths: Sequence[int]
) -> DataFrame:
    """Return the integer key ranges in which the tables differ, for each range width.

    Every width must be a multiple of the smallest. The smallest ranges are compared exactly, in a single
    scan, and a wider range differs if any of its subranges does. Null keys form a separate range.
    """
    min_width = min(widths)
    if min_width < 1 or any(width % min_width for width in widths):
        raise ValueError(f"widths must be positive multiples of the smallest: {widths}")
    ranges_df = compare_groups(
        source, target, floor_div(quote_identifier(key), min_width).alias("finest_no")
    )
    enclosing_ranges = [
        F.struct(
            F.lit(width).cast("bigint").alias("range_width"),
            floor_div("finest_no", width // min_width).alias("range_no"),
        )
        for width in sorted(set(widths))
    ]
    return (
        ranges_df.select(
            "source_rows",
            "landed_rows",
            "is_match",
            F.inline(F.array(enclosing_ranges)),
        )
        .groupBy("range_width", "range_no")
        .agg(
            F.expr("sum(source_rows) AS source_rows"),
            F.expr("sum(landed_rows) AS landed_rows"),
            F.expr("bool_and(is_match) AS is_match"),
        )
        .filter("NOT is_match")
        .drop("is_match")
    )


def diff_by_key(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``changed``, with the changed columns.

    Exact duplicates count once and rows with a null key are excluded. A key that differs and has
    multiple distinct rows on one side is ``ambiguous``, as its rows can't be paired.
    """
    value_cols = [name for name in before.columns if name not in key]
    key_not_null = ~any_null(key)
    distinct_df = count_row_occurrences(
        before.filter(key_not_null), after.filter(key_not_null)
    ).select(
        *quote_identifiers(key),
        F.struct(quote_identifiers(value_cols)).alias("_row"),
        F.expr("source_copies > 0 AS _before"),
        F.expr("landed_copies > 0 AS _after"),
    )
    unmatched_df = (
        distinct_df.filter("_before <> _after")
        .groupBy(quote_identifiers(key))
        .agg(
            F.expr("count_if(_before) AS _gone"),
            F.expr("count_if(_after) AS _new"),
            F.expr("first(_row) FILTER (WHERE _before) AS _old_row"),
            F.expr("first(_row) FILTER (WHERE _after) AS _new_row"),
        )
    )
    # Most rows are unchanged, so shuffle only their keys from here on.
    unchanged_df = (
        distinct_df.filter("_before AND _after")
        .groupBy(quote_identifiers(key))
        .agg(count_rows().alias("_shared"))
    )
    change_type = F.expr("""CASE WHEN _shared > 0 THEN 'ambiguous'
                WHEN _new = 0 THEN 'removed'
                WHEN _gone = 0 THEN 'added'
                WHEN _gone = 1 AND _new = 1 THEN 'changed'
                ELSE 'ambiguous' END""")
    return unmatched_df.join(unchanged_df, list(key), "left").select(
        *quote_identifiers(key),
        change_type.alias("change"),
        F.when(change_type == "changed", _changed_columns(value_cols)).alias(
            "changed_columns"
        ),
    )


def _changed_columns(names: Sequence[str]) -> Column:
    changed_names = (
        F.when(
            F.expr(
                f"_old_row.{quote_identifier(name)} IS DISTINCT FROM _new_row.{quote_identifier(name)}"
            ),
            name,
        )
        for name in names
    )
    return F.concat_ws(",", *changed_names)

"""Primary and foreign key checks that report violations without modifying the input rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import json_cells as cells
from landfall.functions.columns import (
    any_null,
    count_rows,
    resolve_name_collisions,
    quote_identifier,
    quote_identifiers,
    null_safe_join_condition,
)
from landfall.operators.series import OrderedSeries
from landfall.operators.skew import hot_key_condition, estimate_partition_count
from landfall.sources.json_records import (
    FIELDS_COLUMN,
    filter_valid_records,
    deduplicate_deliveries,
)
from landfall.sources.json_source import declared_keys
from landfall.sources.model import Screened

NULL_KEY = "null_key"
DUPLICATE = "duplicate"
CONFLICT = "conflict"
PUBLISHED = "published"


def classify_key_violation(key: Sequence[str]) -> Column:
    """Return ``null_key``, ``duplicate`` or null for rows grouped by key with a ``row_count`` column."""
    return F.when(any_null(key), NULL_KEY).when(F.expr("row_count > 1"), DUPLICATE)


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return key values that contain a null or are duplicated. Only the key columns are read."""
    counts = df.groupBy(quote_identifiers(key)).agg(count_rows().alias("row_count"))
    classified = counts.select(
        *quote_identifiers(key),
        classify_key_violation(key).alias("problem"),
        "row_count",
    )
    return classified.filter("problem IS NOT NULL")


def find_key_conflicts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like :func:`find_key_violations`, but add ``distinct_rows``: 1 for exact duplicates, more for a conflict.

    Rows are first grouped by all columns and only their counts are aggregated per key, so hot keys cause no skew.
    """
    (copies_col,) = resolve_name_collisions(["copies"], beside=df.columns)
    counts = (
        _count_row_occurrences(df, copies_col)
        .groupBy(quote_identifiers(key))
        .agg(F.sum(copies_col).alias("row_count"), count_rows().alias("distinct_rows"))
    )
    classified = counts.select(
        *quote_identifiers(key),
        classify_key_violation(key).alias("problem"),
        "row_count",
        "distinct_rows",
    )
    return classified.filter("problem IS NOT NULL")


def count_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row with counts of null-key rows, duplicate keys and surplus rows beyond the first per key."""
    if not key:
        return df.sparkSession.sql(
            "SELECT 0L AS null_key_rows, 0L AS duplicate_keys, 0L AS surplus_rows"
        )
    return find_key_violations(df, key).selectExpr(
        f"ifnull(sum(row_count) FILTER (WHERE problem = '{NULL_KEY}'), 0) AS null_key_rows",
        f"count_if(problem = '{DUPLICATE}') AS duplicate_keys",
        f"ifnull(sum(row_count - 1) FILTER (WHERE problem = '{DUPLICATE}'), 0) AS surplus_rows",
    )


def enforce_key(df: DataFrame, key: Sequence[str]) -> Screened:
    """Remove exact duplicates and reject rows whose key is null or shared with a different row.

    There is no way to tell which conflicting row is correct, so all are rejected. Each distinct row
    gets the audit columns ``copies`` and ``outcome``; these names get a numeric suffix if they collide
    with existing columns.

    Non-skewed keys need a single shuffle, with a partition count that scales with table size to bound
    per-task memory. Rows with hot keys stay distributed across all partitions and are joined to their
    small table of per-key counts with a broadcast join.
    """
    key_cols = quote_identifiers(key)
    copies_col, distinct_count_col, outcome_col = resolve_name_collisions(
        ["copies", "rivals", "outcome"], beside=df.columns
    )
    num_partitions = estimate_partition_count(df)
    is_hot = hot_key_condition(df, key_cols, num_partitions)
    non_skewed_rows = df if is_hot is None else df.filter(~is_hot)
    distinct_rows = _count_row_occurrences(
        _repartition_by_key(non_skewed_rows, key_cols, num_partitions), copies_col
    ).withColumn(distinct_count_col, count_rows().over(Window.partitionBy(key_cols)))
    if is_hot is not None:
        hot_rows = _count_row_occurrences(df.filter(is_hot), copies_col).alias("_hot")
        counts = F.broadcast(
            hot_rows.groupBy(key_cols).agg(count_rows().alias(distinct_count_col))
        ).alias("_counts")
        distinct_rows = distinct_rows.unionByName(
            hot_rows.join(
                counts, null_safe_join_condition("_hot", "_counts", key)
            ).select("_hot.*", distinct_count_col)
        )
    outcome = (
        F.when(any_null(key), NULL_KEY)
        .when(F.col(distinct_count_col) > 1, CONFLICT)
        .otherwise(PUBLISHED)
    )
    classified = distinct_rows.withColumn(outcome_col, outcome).drop(distinct_count_col)
    return Screened(
        classified, F.col(outcome_col) == PUBLISHED, [copies_col, outcome_col]
    )


def check_declared_keys(deliveries: DataFrame, declarations: DataFrame) -> DataFrame:
    """Count records and key violations for each declared resource.

    Runs on untyped records before loading. Key values are equal if they have the same JSON type
    and value. Resources without a declared key report no violations.
    """
    keys = declared_keys(declarations)
    unique_deliveries = deduplicate_deliveries(
        deliveries.select("record_id", "resource", "payload")
    )
    key_values = F.transform(
        "key_fields", lambda name: cells.get_field(FIELDS_COLUMN, name)
    )
    key_counts = (
        filter_valid_records(unique_deliveries.join(keys, "resource"))
        .groupBy("resource", F.transform(key_values, cells.canonical).alias("key"))
        .agg(count_rows().alias("records"))
        .selectExpr("*", "exists(key, part -> part IS NULL) AS is_null")
        .selectExpr(
            "*", "size(key) > 0 AND NOT is_null AND records > 1 AS is_duplicate"
        )
    )
    totals = key_counts.groupBy("resource").agg(
        F.expr("sum(records) AS record_count"),
        F.expr("sum(records) FILTER (WHERE is_null) AS null_key_records"),
        F.expr("count_if(is_duplicate) AS duplicate_keys"),
        F.expr("sum(records - 1) FILTER (WHERE is_duplicate) AS surplus_records"),
    )
    return keys.select("resource").join(totals, "resource", "left").fillna(0)


def key_gaps(df: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Return the ranges of integers missing between a key's minimum and maximum values.

    Each group defined by the ``within`` columns is checked separately. Keys are first packed into 64-bit
    bitmaps, which shrinks a dense key by a factor of 64 before the shuffle. Only the endpoints of the
    contiguous ranges in those bitmaps are then sorted.
    """
    group_cols = quote_identifiers(within)
    bitmaps = (
        df.select(
            *group_cols, F.col(quote_identifier(key)).cast("bigint").alias("_key")
        )
        .filter("_key IS NOT NULL")
        .groupBy(*group_cols, F.expr("_key & -64L AS base"))
        .agg(F.expr("bit_or(shiftleft(1L, int(_key & 63))) AS bits"))
    )
    ranges = (
        bitmaps.withColumn("first", _set_bit_positions("bits & ~shiftleft(bits, 1)"))
        .withColumn("last", _set_bit_positions("bits & ~shiftrightunsigned(bits, 1)"))
        .select(*group_cols, "base", F.inline(F.arrays_zip("first", "last")))
        .selectExpr(*group_cols, "base + first AS first", "base + last AS last")
    )
    return (
        OrderedSeries.of_long(ranges, group_cols, ["first"])
        .with_previous("before", "last")
        .rows()
        .filter("before[0] + 1 < first")
        .selectExpr(
            *group_cols, "before[0] + 1 AS first_missing", "first - 1 AS last_missing"
        )
    )


def find_orphan_keys(
    child_df: DataFrame,
    foreign_key: str,
    child_key: str,
    parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Return foreign key values with no matching parent, each with its row count and minimum child key.

    Child rows are aggregated before the join, so a hot key contributes only one row to it.
    """
    referenced_keys = (
        child_df.groupBy(F.col(quote_identifier(foreign_key)).alias("missing_id"))
        .agg(
            count_rows().alias("row_count"),
            F.min(quote_identifier(child_key)).alias("first_child"),
        )
        .filter("missing_id IS NOT NULL")
    )
    existing_keys = parent_df.select(
        F.col(quote_identifier(parent_key)).alias("missing_id")
    ).distinct()
    return referenced_keys.join(existing_keys, "missing_id", "left_anti")


def _repartition_by_key(
    df: DataFrame, key: Sequence[str], min_partitions: int
) -> DataFrame:
    """Repartition by key, using an explicit partition count when more than one is needed.

    Otherwise Spark coalesces partitions by compressed size, which is far smaller than their in-memory size.
    """
    if min_partitions == 1:
        return df.repartition(*key)
    return df.repartition(
        max(min_partitions, df.sparkSession.sparkContext.defaultParallelism), *key
    )


def _count_row_occurrences(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(quote_identifiers(df.columns)).agg(count_rows().alias(count_col))


def _set_bit_positions(bitmap: str) -> Column:
    """Return the positions of a non-zero bitmap's set bits in ascending order.

    Uses a fast path for a single set bit, the common case for dense keys.
    """
    scan_expr = f"filter(sequence(0, 63), place -> getbit({bitmap}, place) = 1)"
    return F.expr(
        f"IF(bit_count({bitmap}) = 1, array(length(bin({bitmap})) - 1), {scan_expr})"
    )

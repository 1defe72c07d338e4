"""Exact column profiles and data quality checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import (
    any_of,
    count_rows,
    quote_identifier,
    quote_identifiers,
)
from landfall.session import create_small_dataframe, union_all

ALL_RULES = "all_rules"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts and its minimum, maximum and most frequent value.

    Values are compared in their native type and returned as strings. Frequency ties resolve to the smallest
    value. Columns of the same type share one scan and one shuffle of their value counts.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, data_type in df.dtypes:
        columns_by_type.setdefault(data_type, []).append(name)
    profiles = union_all(
        _profile_same_type_columns(df, columns) for columns in columns_by_type.values()
    )
    all_columns = create_small_dataframe(
        df.sparkSession, zip(df.columns), "column_name string"
    )
    return all_columns.join(profiles, "column_name", "left").fillna(0)


def check_rules(df: DataFrame, rules: Mapping[str, Column], key: str) -> DataFrame:
    """Count the rows that fail each rule, and any rule (``all_rules``), in one scan.

    A rule is a predicate that valid rows satisfy; null counts as a failure. ``first_failed_<key>`` is the
    smallest key among a rule's failing rows.
    """
    failures = {name: ~F.ifnull(rule, F.lit(False)) for name, rule in rules.items()}
    failures[ALL_RULES] = any_of(failures.values())
    flagged_df = df.select(
        quote_identifier(key),
        *(failed.alias(f"_{i}") for i, failed in enumerate(failures.values())),
    )
    rule_stats = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.expr("count(*) AS checked_rows"),
            F.expr(f"count_if(_{i}) AS failed_rows"),
            F.expr(f"try_divide(count_if(_{i}), count(*)) AS failed_share"),
            F.expr(
                f"min({quote_identifier(key)}) FILTER (WHERE _{i}) AS {quote_identifier(f'first_failed_{key}')}"
            ),
        )
        for i, name in enumerate(failures)
    ]
    return flagged_df.agg(F.array(rule_stats).alias("findings")).select(
        F.inline("findings")
    )


def table_counts(df: DataFrame, *metrics: Column) -> DataFrame:
    """Return one row with ``row_count``, any extra ``metrics``, and the total ``null_cells`` across all columns."""
    null_count_sql = ", ".join(
        f"count(*) - count({name})" for name in quote_identifiers(df.columns)
    )
    null_cells = F.expr(
        f"aggregate(array({null_count_sql}), 0L, (total, nulls) -> total + nulls) AS null_cells"
    )
    return df.agg(count_rows().alias("row_count"), *metrics, null_cells)


def null_counts(df: DataFrame) -> DataFrame:
    """Return the row count and null count of each column, with a zero-based ``column_no``."""
    column_stats = [
        F.struct(
            F.expr(f"{i} AS column_no"),
            F.lit(name).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count(*) - count({quote_identifier(name)}) AS null_count"),
        )
        for i, name in enumerate(df.columns)
    ]
    return df.agg(F.array(column_stats).alias("columns")).select(F.inline("columns"))


def _profile_same_type_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Profile columns by counting each value, then aggregating by frequency, as distinct frequencies are few."""
    values = df.select(
        F.posexplode(F.array(quote_identifiers(columns))).alias("place", "value")
    )
    frequency_stats = (
        values.groupBy("place", "value")
        .agg(count_rows().alias("copies"))
        .groupBy("place", "copies")
        .agg(
            F.expr("count(value) AS different"),
            F.expr("count_if(value IS NULL) AS nulls"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
    )
    return frequency_stats.groupBy(
        F.get(F.lit(columns), "place").alias("column_name")
    ).agg(
        F.expr("sum(copies * (different + nulls)) AS row_count"),
        F.expr("sum(copies * nulls) AS null_count"),
        F.expr("sum(different) AS distinct_count"),
        F.expr("string(min(low)) AS min_value"),
        F.expr("string(max(high)) AS max_value"),
        F.expr("string(max_by(low, copies) FILTER (WHERE different > 0)) AS top_value"),
        F.expr("max(copies) FILTER (WHERE different > 0) AS top_count"),
    )

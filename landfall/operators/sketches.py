"""Approximate statistics from a single scan that shuffles only fixed-size sketches.

Sketches are merged in two stages, so that no task receives one from every task of a large scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from landfall.functions.columns import quote_identifier
from landfall.functions.fingerprint import row_hash

MERGE_GROUPS = 512

# 2**15 registers give a standard error of 0.6% on distinct counts.
_DISTINCT_SKETCH_BITS = 15
# Rank error is about 0.1%. Unlike percentile_approx, this sketch keeps all 64 bits of a value.
_QUANTILE_SKETCH_SIZE = 2048
# A frequency sketch's error is under 3.5 / size of all rows, so this keeps it within a quarter of the threshold.
_COUNTERS_PER_SHARE = 14
# Spark's frequency sketches have at most a million counters.
MIN_SHARE = _COUNTERS_PER_SHARE / 1_000_000


def approximate_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count, approximate distinct count and approximate median.

    The median is one of the column's values, and is null for non-integer columns.
    """
    sketch_exprs, merge_exprs, results = [], [], []
    for i, field in enumerate(df.schema):
        value = quote_identifier(field.name)
        sketch_exprs += [
            f"count({value}) AS count_{i}",
            f"hll_sketch_agg(nvl2({value}, xxhash64({value}), NULL), {_DISTINCT_SKETCH_BITS}) AS distinct_{i}",
        ]
        merge_exprs += [
            f"ifnull(sum(count_{i}), 0) AS count_{i}",
            f"hll_sketch_estimate(hll_union_agg(distinct_{i})) AS distinct_{i}",
        ]
        median = "CAST(NULL AS BIGINT)"
        if isinstance(field.dataType, IntegralType):
            sketch_exprs.append(
                f"kll_sketch_agg_bigint({value}, {_QUANTILE_SKETCH_SIZE}) AS ranks_{i}"
            )
            merge_exprs.append(
                f"kll_merge_agg_bigint(ranks_{i}, {_QUANTILE_SKETCH_SIZE}) AS ranks_{i}"
            )
            median = f"IF(count_{i} > 0, kll_sketch_get_quantile_bigint(ranks_{i}, 0.5), NULL)"
        results.append(
            _column_stats_struct(
                field.name,
                f"count_{i} AS value_count",
                f"distinct_{i} AS distinct_estimate",
                f"{median} AS median_estimate",
            )
        )
    merged_df = (
        _group_by_partition_bucket(df)
        .agg(*map(F.expr, sketch_exprs))
        .selectExpr(*merge_exprs)
    )
    return merged_df.select(F.inline(F.array(results)))


def estimate_distinct(df: DataFrame, column_sets: Sequence[Sequence[str]]) -> list[int]:
    """Estimate the number of distinct combinations in each column set, counting null as a value."""
    names = [f"set_{i}" for i in range(len(column_sets))]
    hashes = [
        row_hash(StructType([df.schema[column] for column in columns]))
        for columns in column_sets
    ]
    sketches_df = _group_by_partition_bucket(df.select(hashes).toDF(*names)).agg(
        *(
            F.expr(f"hll_sketch_agg({name}, {_DISTINCT_SKETCH_BITS}) AS {name}")
            for name in names
        )
    )
    return list(
        sketches_df.selectExpr(
            *(f"hll_sketch_estimate(hll_union_agg({n}))" for n in names)
        ).first()
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return, as strings, each column's non-null values that occur in at least ``share`` of all rows.

    There are no false negatives, and no value below ``share / 2`` is returned. The error in ``row_estimate``
    is under ``share / 4`` of all rows. Each column yields at most ``2 / share + 1`` rows. The sketch cannot
    guarantee these bounds below ``MIN_SHARE``, so a lower ``share`` raises ``ValueError``.
    """
    if not MIN_SHARE <= share <= 1:
        raise ValueError(f"share must lie between {MIN_SHARE} and 1")
    num_counters = math.ceil(_COUNTERS_PER_SHARE / share)
    top_k = min(math.floor(2 / share) + 1, num_counters)
    sketch_exprs = ["count(*) AS total"]
    merge_exprs = ["sum(total) AS total"]
    results = []
    for i, name in enumerate(columns):
        value = quote_identifier(name)
        if not isinstance(df.schema[name].dataType, IntegralType):
            value = f"CAST({value} AS STRING)"
        sketch_exprs.append(
            f"approx_top_k_accumulate({value}, {num_counters}) AS top_{i}"
        )
        merge_exprs.append(f"approx_top_k_combine(top_{i}, {num_counters}) AS top_{i}")
        top_k_expr = f"approx_top_k_estimate(top_{i}, {top_k})"
        results.append(
            _column_stats_struct(
                name,
                f"CAST({top_k_expr} AS ARRAY<STRUCT<value STRING, row_estimate BIGINT>>) AS top",
            )
        )
    # Merging zero frequency sketches raises an error, so group by a constant to skip the merge on empty input.
    merged_df = (
        _group_by_partition_bucket(df)
        .agg(*map(F.expr, sketch_exprs))
        .groupBy(F.lit(True))
        .agg(*map(F.expr, merge_exprs))
    )
    return (
        merged_df.select("total", F.inline(F.array(results)))
        .selectExpr("total", "column_name", "inline(top)")
        .filter(f"value IS NOT NULL AND row_estimate >= total * {0.75 * share}")
        .drop("total")
    )


def _group_by_partition_bucket(df: DataFrame) -> GroupedData:
    return df.withColumn("_tasks", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        "_tasks"
    )


def _column_stats_struct(name: str, *expressions: str) -> Column:
    return F.struct(F.lit(name).alias("column_name"), *map(F.expr, expressions))

"""Partition sizing and hot key detection for large or skewed tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from landfall.functions.columns import count_rows, quote_identifier, sum_or_zero
from landfall.operators.sketches import MIN_SHARE, find_frequent_values
from landfall.session import shuffle_partitions

MIN_HOT_ROWS = 20_000
MAX_FAIR_SHARE = 1 / 8

TASK_BYTES = 64 * 2**20
# Approximate per-row overhead in a hash table or sort, excluding the values.
_ROW_BYTES = 64
_VALUE_BYTES = 8


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate the partition count that gives each task about ``TASK_BYTES`` of uncompressed data.

    Scans the variable-length columns once. Nested values are sized by their string representation.
    """
    variable_bytes = [
        sum_or_zero(F.octet_length(F.col(quote_identifier(field.name)).cast("string")))
        for field in rows.schema
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        )
    ]
    fixed_bytes = count_rows() * (_ROW_BYTES + _VALUE_BYTES * len(rows.columns))
    return max(
        1, math.ceil(sum(rows.agg(fixed_bytes, *variable_bytes).first()) / TASK_BYTES)
    )


def hot_key_condition(
    rows: DataFrame, key: Sequence[str], min_tasks: int = 1
) -> Column | None:
    """Return a predicate matching rows with a hot key, or None if there are no hot keys.

    A key is hot if it has at least ``MIN_HOT_ROWS`` rows and roughly one task's share of the table or more.
    A sketch finds them in one scan of the key columns, and there are at most two per task. The predicate
    has the same value for all rows of a key, so it can affect performance but never results.

    The task count is the larger of the session's shuffle partition count and ``min_tasks``.
    """
    key_hash = F.xxhash64(*key)
    num_tasks = max(min_tasks, shuffle_partitions(rows.sparkSession))
    fair_share = max(MIN_SHARE, min(1 / num_tasks, MAX_FAIR_SHARE))
    frequent_df = find_frequent_values(
        rows.select(key_hash.alias("key_hash")), ["key_hash"], fair_share
    )
    hot_hashes = [
        int(row.value)
        for row in frequent_df.collect()
        if row.row_estimate >= MIN_HOT_ROWS
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None

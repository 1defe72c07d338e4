"""Streaming upserts and key violation monitoring for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import count_rows, quote_identifiers
from landfall.operators.history import get_latest_per_key
from landfall.operators.keys import classify_key_violation
from landfall.streaming.runtime import Stream, create_upsert_stream


def merge_changes(changes: DataFrame, key: Sequence[str], folder: str) -> Stream:
    """Upsert the latest row for each key, along with the ``first_run_id`` that delivered the key.

    ``changes`` follows the format described in :mod:`landfall.operators.history`. Rows are ordered by run
    and row number, so a late row from an older run never overwrites a newer one.
    """
    return create_upsert_stream(
        get_latest_per_key(changes, key, first_run_id=F.min("run_id")), folder, key
    )


def monitor_key_violations(df: DataFrame, key: Sequence[str], folder: str) -> Stream:
    """Track null and duplicate keys, and whether their rows are ``conflicting``.

    State per key is limited to its row count and its minimum and maximum rows. Reported violations
    can be updated but are never retracted.
    """
    non_key_struct = F.struct(
        quote_identifiers(name for name in df.columns if name not in key)
    )
    key_stats_df = df.groupBy(quote_identifiers(key)).agg(
        count_rows().alias("row_count"),
        (F.min(non_key_struct) != F.max(non_key_struct)).alias("conflicting"),
    )
    classified_df = key_stats_df.select(
        *quote_identifiers(key),
        classify_key_violation(key).alias("problem"),
        "row_count",
        "conflicting",
    )
    return create_upsert_stream(
        classified_df.filter("problem IS NOT NULL"), folder, key
    )

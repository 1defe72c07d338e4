"""Streaming deduplication that handles any number of duplicates, however late they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import resolve_name_collisions

SALT_BUCKETS = 256


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the first row for each key. Rows that share a key must be exact duplicates.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that holds its key's state. To limit skew,
    rows are first randomly salted and deduplicated per salt, so at most ``SALT_BUCKETS`` per key reach that task.
    """
    (salt_col,) = resolve_name_collisions(["salt"], beside=df.columns)
    salted_df = df.withColumn(salt_col, (F.rand(seed=0) * SALT_BUCKETS).cast("int"))
    return (
        salted_df.dropDuplicates([*key, salt_col])
        .drop(salt_col)
        .dropDuplicates(list(key))
    )

"""Incrementally load a growing source without storing duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import any_null, quote_identifiers
from landfall.session import union_all
from landfall.storage.scratch import stage_for_join
from landfall.storage.versioned import VersionedTable


class IncrementalTable:
    """An append-only table with one row per ``key``.

    Records may arrive late and out of key order, so a high-water mark would miss some. Instead, each load
    anti-joins against the stored keys, reading only the key columns. If there are few new keys, they are
    broadcast and Spark filters out the other rows before any shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]):
        self.key = list(key)
        self.versions = VersionedTable(spark, folder)

    def load(self, df: DataFrame) -> int:
        """Append rows with new keys, tagged with ``load_no``, and return the number appended.

        Rows that share a key must be exact duplicates. A null key can't be matched by later loads, so it
        fails the load and leaves the table unchanged.
        """
        version = self.versions.latest()
        validated_df = df.filter(
            F.isnull(F.assert_true(~any_null(self.key), "a row has a null key"))
        )
        new_df = validated_df.dropDuplicates(self.key)
        if version.segments:
            stored_keys = union_all(self.versions.scans(version.segments)).select(
                quote_identifiers(self.key)
            )
            new_keys = (
                validated_df.select(quote_identifiers(self.key))
                .distinct()
                .join(stored_keys, self.key, "left_anti")
            )
            new_df = new_df.join(stage_for_join(new_keys), self.key, "left_semi")
        output_df = new_df.select(
            *quote_identifiers(df.columns), F.lit(version.number + 1).alias("load_no")
        )
        version.require_fit(output_df)
        return self.versions.append(version, output_df).row_count

    def read(self) -> DataFrame:
        """Return the rows from all loads."""
        return union_all(self.versions.scans(self.versions.current().segments))

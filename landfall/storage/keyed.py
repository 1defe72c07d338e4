"""A stored table with one row per key, updated through upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import quote_identifiers, null_safe_join_condition
from landfall.session import union_all
from landfall.storage.parquet import StoredTable
from landfall.storage.versioned import VersionedTable

MAX_PATCHES = 8


class KeyedTable:
    """A merge-on-read table: a base segment plus patches that supersede earlier rows with the same key.

    An upsert writes only the changed rows. When there are more than ``max_patches`` patches, they are
    compacted into one, or merged into the base if they total at least half its row count. This avoids
    repeatedly rewriting a large table for small updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        max_patches: int = MAX_PATCHES,
    ):
        self.spark = spark
        self.key = list(key)
        self.max_patches = max_patches
        self.versions = VersionedTable(spark, folder)

    def exists(self) -> bool:
        """Return whether the table has a committed version, even one with no rows."""
        return self.versions.latest().number > 0

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._resolve(self.versions.current().segments)

    def upsert(self, updates_df: DataFrame) -> int:
        """Insert or replace rows by key and return the number written. Expects at most one row per key.

        Key matching is null-safe, and the operation is idempotent.
        """
        version = self.versions.latest()
        version.require_fit(updates_df)
        patch = self.versions.write_segment(updates_df)
        if patch.row_count or not version.segments:
            self.versions.commit(version, self._compacted([*version.segments, patch]))
        return patch.row_count

    def _compacted(self, segments: list[StoredTable]) -> list[StoredTable]:
        base, *patches = segments
        if len(patches) <= self.max_patches:
            return segments
        if 2 * sum(patch.row_count for patch in patches) < base.row_count:
            return [base, self.versions.write_segment(self._newest_rows(patches))]
        return [self.versions.write_segment(self._resolve(segments))]

    def _resolve(self, segments: Sequence[StoredTable]) -> DataFrame:
        base, *patches = segments
        base_df = base.read(self.spark)
        if not patches:
            return base_df
        patch_keys_df = union_all(self.versions.scans(patches)).select(
            quote_identifiers(self.key)
        )
        unchanged_df = base_df.alias("base").join(
            patch_keys_df.alias("patch"),
            null_safe_join_condition("base", "patch", self.key),
            "left_anti",
        )
        return unchanged_df.unionByName(self._newest_rows(patches))

    def _newest_rows(self, patches: Sequence[StoredTable]) -> DataFrame:
        if len(patches) == 1:
            return patches[0].read(self.spark)
        patches_df = union_all(
            patch.read(self.spark).select(
                F.struct("*").alias("row"), F.lit(index).alias("patch_no")
            )
            for index, patch in enumerate(patches)
        )
        grouped_by_key = patches_df.groupBy(
            [f"row.{name}" for name in quote_identifiers(self.key)]
        )
        return grouped_by_key.agg(F.max_by("row", "patch_no").alias("_newest")).select(
            "_newest.*"
        )

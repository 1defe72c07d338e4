"""A stored table that supports atomic partition replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.errors import AlreadyExistsError
from landfall.functions.columns import quote_identifiers
from landfall.session import union_all
from landfall.storage.parquet import StoredTable
from landfall.storage.scratch import read_for_join
from landfall.storage.versioned import Version, VersionedTable


class PartitionedTable:
    """A table partitioned by a non-null, non-empty string column, such as a date.

    Replacing partitions appends a segment with the new rows and a table of the replaced partition values.
    Reads filter those partitions out of older segments, whose other files remain in use.
    """

    def __init__(self, spark: SparkSession, folder: str, partition_by: str):
        self.spark = spark
        self.partition_by = partition_by
        self.versions = VersionedTable(spark, folder)
        self._listed: dict[str, DataFrame] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.latest().number > 0

    def create(self, df: DataFrame) -> None:
        """Create the table with ``df`` as its initial data."""
        if self.exists():
            raise AlreadyExistsError(f"{self.versions.folder} already holds a table")
        segment = self.versions.write_segment(df, self.partition_by)
        self.versions.commit(Version(), [segment], replaced=[])

    def read(self) -> DataFrame:
        """Read the current version, including the partition column."""
        version = self.versions.current()
        replaced = [
            StoredTable.from_dict(metadata) for metadata in version.notes["replaced"]
        ]
        return union_all(
            self._filter(self._scan(segment), replaced[index:], "left_anti")
            for index, segment in enumerate(version.segments)
        )

    def replace(self, partitions_df: DataFrame, df: DataFrame) -> None:
        """Replace the partitions listed in the single-column ``partitions_df`` with their rows in ``df``.

        Listed partitions with no rows in ``df`` become empty.
        """
        if partitions_df.isEmpty():
            return
        version = self.versions.current()
        version.require_fit(df)
        partition_values = self.versions.write_segment(
            partitions_df.toDF(self.partition_by)
        )
        segment = self.versions.write_segment(
            self._filter(df, [partition_values], "left_semi"), self.partition_by
        )
        replaced = [*version.notes["replaced"], partition_values.to_dict()]
        self.versions.commit(version, [*version.segments, segment], replaced=replaced)

    def _filter(
        self, df: DataFrame, partition_values: list[StoredTable], how: str
    ) -> DataFrame:
        if not partition_values:
            return df
        return df.join(
            read_for_join(self.spark, partition_values), self.partition_by, how
        ).select(quote_identifiers(df.columns))

    def _scan(self, segment: StoredTable) -> DataFrame:
        """Return a memoized DataFrame for the segment. Segments are immutable, so one file listing is enough."""
        if segment.location not in self._listed:
            self._listed[segment.location] = segment.read(self.spark)
        return self._listed[segment.location]

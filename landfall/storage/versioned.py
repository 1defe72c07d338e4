"""Versioned tables backed by immutable files.

Each commit writes new Parquet directories, called segments, followed by a small metadata file that
lists the segments of the new version. Readers see the previous version until that file exists, so a
failure at any point leaves the table unchanged. A table supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from landfall.errors import NotFoundError
from landfall.functions.columns import require_same_columns
from landfall.storage import files
from landfall.storage.parquet import StoredTable, write_parquet


@dataclass(frozen=True)
class Version:
    """A table snapshot: its segments, oldest first, and the commit metadata in ``notes``.

    Version 0 represents the table before its first commit.
    """

    number: int = 0
    segments: tuple[StoredTable, ...] = ()
    notes: dict = field(default_factory=dict)

    def require_fit(self, df: DataFrame) -> None:
        """Raise if the schema of ``df`` is incompatible with the existing segments."""
        if self.segments:
            require_same_columns(self.segments[0].schema, df.schema)


class VersionedTable:
    """A table whose version metadata and segments are stored under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)

    def latest(self) -> Version:
        """Return the latest committed version, or version 0 if there is none."""
        number = self._latest_number()
        if number == 0:
            return Version()
        metadata = json.loads(files.read_text(self.spark, self._version_file(number)))
        return Version(
            number,
            tuple(map(StoredTable.from_dict, metadata["segments"])),
            metadata["notes"],
        )

    def current(self) -> Version:
        """Return the latest committed version, raising ``NotFoundError`` if there is none."""
        version = self.latest()
        if version.number == 0:
            raise NotFoundError(f"nothing has been stored in {self.folder}")
        return version

    def write_segment(
        self, df: DataFrame, partition_by: str | None = None
    ) -> StoredTable:
        """Write a new segment, which is not visible to readers until it is committed."""
        return write_parquet(
            df, files.unique_child_path(f"{self.folder}/segments"), partition_by
        )

    def commit(
        self, previous: Version, segments: Iterable[StoredTable], **notes
    ) -> Version:
        """Commit ``segments`` as the version after ``previous``, failing if that version already exists."""
        version = Version(previous.number + 1, tuple(segments), notes)
        metadata = {
            "segments": [segment.to_dict() for segment in version.segments],
            "notes": notes,
        }
        files.create_text(
            self.spark, self._version_file(version.number), json.dumps(metadata)
        )
        return version

    def append(self, previous: Version, df: DataFrame) -> StoredTable:
        """Commit a version that appends ``df`` to ``previous``, and return the new segment."""
        segment = self.write_segment(df)
        new_segments = [segment] if segment.row_count or not previous.segments else []
        self.commit(previous, [*previous.segments, *new_segments])
        return segment

    def scans(self, segments: Sequence[StoredTable]) -> list[DataFrame]:
        """Read unpartitioned segments with one scan per distinct schema."""
        by_schema: dict[str, list[StoredTable]] = {}
        for segment in segments:
            by_schema.setdefault(segment.schema.json(), []).append(segment)
        return [
            self.spark.read.schema(group[0].schema).parquet(
                *(part.location for part in group)
            )
            for group in by_schema.values()
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.folder}/versions/{number:010d}.json"

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_unused(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

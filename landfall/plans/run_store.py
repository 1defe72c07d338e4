"""Persisted run state: everything needed to resume a run or read it later.

::

    <root>/run_<id>/plan.json                  reserves the id; lists the namespace and tables
    <root>/run_<id>/tables/<name>/<attempt>/   Parquet files from one write attempt
    <root>/run_<id>/receipts/<name>.json       commit record pointing to the successful attempt
    <root>/manifests/run_<id>.json             written last; marks the run as complete

Each attempt writes to a new directory and is committed only once its commit record exists. A partial write
is therefore never mistaken for a complete table, and a restart has nothing to overwrite or delete.
"""

from __future__ import annotations

import datetime
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.errors import AlreadyExistsError, NotFoundError
from landfall.operators.manifests import MANIFEST_SCHEMA
from landfall.session import create_small_dataframe
from landfall.sources.model import Screened
from landfall.storage import files
from landfall.storage.catalog import require_safe_name
from landfall.storage.parquet import StoredTable, write_parquet, write_parquet_split

RUN_PREFIX = "run_"

# The label under which a run registers a table.
LABEL_TEMPLATE = "agent_{run_id}_{table_name}"

# Storage name for input not assigned to any table. Table names can't contain hyphens, so it can't collide.
SOURCE_REJECTS = "source-rejects"


def dataset_label(run_id: str, table_name: str) -> str:
    """Return the dataset label for a run's table."""
    return LABEL_TEMPLATE.format(run_id=run_id, table_name=table_name)


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Read the manifest entries of all completed runs under a storage root."""
    if not files.exists(spark, f"{root}/manifests"):
        return create_small_dataframe(spark, [], MANIFEST_SCHEMA)
    return _read_entries(spark, f"{root}/manifests")


@dataclass(frozen=True)
class RunPlan:
    """A run's target ``namespace`` and the ``tables`` to publish, in order."""

    namespace: str
    tables: Sequence[str]


@dataclass(frozen=True)
class CommitRecord:
    """Metadata recording that a resource was fully written.

    Attributes:
        rows: The accepted rows.
        quarantined: The rejected rows, if the resource was validated.
        evidence: Audit columns stored with both but excluded from the published table.
        stored_at: When the write finished, as an ISO 8601 string in UTC.
    """

    rows: StoredTable
    quarantined: StoredTable | None
    evidence: Sequence[str]
    stored_at: str

    @property
    def published_schema(self) -> StructType:
        """The schema of the published table, excluding audit columns."""
        return StructType(
            [field for field in self.rows.schema if field.name not in self.evidence]
        )

    def to_json(self) -> str:
        """Serialize the commit record as JSON."""
        return json.dumps(vars(self), default=StoredTable.to_dict)

    @classmethod
    def from_json(cls, text: str) -> CommitRecord:
        """Deserialize a commit record produced by :meth:`to_json`."""
        data = json.loads(text)
        quarantined = data["quarantined"] and StoredTable.from_dict(data["quarantined"])
        return cls(
            StoredTable.from_dict(data["rows"]),
            quarantined,
            data["evidence"],
            data["stored_at"],
        )


class RunStore:
    """Reads and writes the data and metadata files of one run."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark = spark
        self.run_id = run_id
        self.name = require_safe_name(RUN_PREFIX + run_id)
        self.root = files.qualify_path(spark, root)
        self._folder = f"{self.root}/{self.name}"
        self._plan_file = f"{self._folder}/plan.json"
        self._manifest_file = f"{self.root}/manifests/{self.name}.json"

    def require_unused(self) -> None:
        """Raise if any run under the root, complete or not, has already used this id."""
        if files.exists(self.spark, self._folder) or self.is_complete():
            raise AlreadyExistsError(
                f"run {self.run_id} already exists under {self.root}"
            )

    def claim(self, plan: RunPlan) -> None:
        """Reserve the run id by writing the plan file."""
        files.create_text(self.spark, self._plan_file, json.dumps(asdict(plan)))

    def plan(self) -> RunPlan:
        """Read the plan that the run was started with."""
        if not files.exists(self.spark, self._plan_file):
            raise NotFoundError(f"there is no run {self.run_id} under {self.root}")
        return RunPlan(**json.loads(files.read_text(self.spark, self._plan_file)))

    def store(
        self, name: str, content: DataFrame | Screened, partition_by: str | None = None
    ) -> CommitRecord:
        """Write a resource's rows, then its commit record."""
        location = files.unique_child_path(f"{self._folder}/tables/{name}")
        if isinstance(content, Screened):
            accepted, quarantined = write_parquet_split(
                content.rows, location, content.accept, partition_by
            )
            commit = CommitRecord(
                accepted, quarantined, list(content.evidence), _utc_now_iso()
            )
        else:
            commit = CommitRecord(
                write_parquet(content, location, partition_by), None, [], _utc_now_iso()
            )
        files.create_text(self.spark, self._receipt_file(name), commit.to_json())
        return commit

    def receipt(self, name: str) -> CommitRecord | None:
        """Return a resource's commit record, or None if it hasn't been committed."""
        if not files.exists(self.spark, self._receipt_file(name)):
            return None
        return CommitRecord.from_json(
            files.read_text(self.spark, self._receipt_file(name))
        )

    def complete(self, commits: dict[str, CommitRecord]) -> None:
        """Write the manifest for these tables as a single JSON Lines file, preserving their order."""
        entries = [
            {
                "run_id": self.run_id,
                "position": position,
                "table_name": name,
                "label": dataset_label(self.run_id, name),
                "location": commit.rows.location,
                "row_count": commit.rows.row_count,
                "size_bytes": commit.rows.size_bytes,
                "published_at": commit.stored_at,
                "layout": [
                    {"name": field.name, "type": field.dataType.simpleString()}
                    for field in commit.published_schema
                ],
            }
            for position, (name, commit) in enumerate(commits.items())
        ]
        files.create_text(
            self.spark,
            self._manifest_file,
            "".join(f"{json.dumps(e)}\n" for e in entries),
        )

    def is_complete(self) -> bool:
        """Return whether the run's manifest exists."""
        return files.exists(self.spark, self._manifest_file)

    def manifest(self) -> DataFrame:
        """Read the run's manifest."""
        return _read_entries(self.spark, self._manifest_file)

    def _receipt_file(self, name: str) -> str:
        return f"{self._folder}/receipts/{name}.json"


def _read_entries(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).json(location, mode="FAILFAST")


def _utc_now_iso() -> str:
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None).isoformat()

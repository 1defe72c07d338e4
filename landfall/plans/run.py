"""Read API for a completed run."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from landfall.errors import NotFoundError
from landfall.operators.preview import PREVIEW_ROWS, preview_report
from landfall.plans.run_store import SOURCE_REJECTS, CommitRecord, RunPlan, RunStore
from landfall.session import rebind_to_session, create_child_session
from landfall.storage.catalog import qualified_name, require_safe_name


@dataclass(frozen=True)
class RunSummary:
    """The result of a load, reported to the caller as a single line of JSON.

    Attributes:
        tables: The published tables, in publish order.
        sandbox_id: The namespace, set only if the load generated it, since the caller can't know it otherwise.
    """

    tables: Sequence[str]
    sandbox_id: str | None = None

    def to_json(self) -> str:
        """Serialize the summary to a single line of JSON."""
        sandbox_fields = (
            {} if self.sandbox_id is None else {"sandbox_id": self.sandbox_id}
        )
        return json.dumps({**sandbox_fields, "tables": list(self.tables)})

    @classmethod
    def parse(cls, output: str) -> RunSummary:
        """Parse the summary from the last non-blank line of a load's output."""
        _, _, last_line = output.rstrip().replace("\r", "\n").rpartition("\n")
        match json.loads(last_line):
            case {"tables": [*names], **others} if all(
                isinstance(name, str) for name in names
            ):
                return cls(names, others.get("sandbox_id"))
        raise ValueError(f"not a run summary: {last_line!r}")


class Run:
    """Provides access to the tables that one load published to its own namespace."""

    def __init__(self, store: RunStore, plan: RunPlan):
        self.spark = store.spark
        self.run_id = store.run_id
        self.namespace = plan.namespace
        self.table_names = list(plan.tables)
        self._store = store

    def summary(self) -> str:
        """Return the run's :class:`RunSummary` as JSON."""
        is_generated_namespace = self.namespace == self._store.name
        return RunSummary(
            self.table_names, self.namespace if is_generated_namespace else None
        ).to_json()

    def manifest(self) -> DataFrame:
        """Return one row per table with its position, label, location, row count, size in bytes, time and columns."""
        return self._store.manifest()

    def table(self, name: str) -> DataFrame:
        """Read a published table from the catalog."""
        return self.spark.table(qualified_name(self.namespace, name))

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a SQL query, resolving unqualified table names in this run's namespace.

        Named parameters (``:name``) are bound as values, never interpolated into the query. The caller's
        current namespace and temporary views are neither used nor modified. Tables from other runs can
        still be read by their fully qualified names: a namespace does not provide access control.
        """
        return rebind_to_session(
            self.spark, self._own_session.sql(query, dict(parameters or {}))
        )

    def preview(self, limit: int = PREVIEW_ROWS) -> DataFrame:
        """Build a printable preview report of the tables listed in the run summary."""
        return preview_report(
            self.spark, self.table, RunSummary.parse(self.summary()).tables, limit
        )

    def quarantine(self, name: str | None = None) -> DataFrame:
        """Return a table's quarantined rows or, if no name is given, the source rejects that matched no table."""
        if name is None:
            return self._receipt(SOURCE_REJECTS).rows.read(self.spark)
        quarantined = self._receipt(require_safe_name(name)).quarantined
        if quarantined is None:
            raise NotFoundError(f"run {self.run_id} didn't screen {name}")
        return quarantined.read(self.spark)

    def audit_trail(self, name: str) -> DataFrame:
        """Return all published and quarantined rows of a validated resource, including its audit columns."""
        quarantined_df = self.quarantine(name)
        return self._receipt(name).rows.read(self.spark).unionByName(quarantined_df)

    @cached_property
    def _own_session(self) -> SparkSession:
        session = create_child_session(self.spark)
        session.catalog.setCurrentDatabase(self.namespace)
        return session

    def _receipt(self, name: str) -> CommitRecord:
        commit_record = self._store.receipt(name)
        if commit_record is None:
            raise NotFoundError(f"run {self.run_id} stored nothing as {name}")
        return commit_record

"""Sources and their resources: the pluggable, user-defined inputs to a load."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from landfall.errors import InvalidNameError
from landfall.storage.catalog import require_safe_name


@dataclass(frozen=True)
class Screened:
    """A row-level validation result. The load publishes accepted rows and quarantines the rest.

    Attributes:
        rows: All rows, both valid and invalid.
        accept: A predicate that is true for the rows to publish.
        evidence: Diagnostic columns that explain the result. They are retained but not published.
    """

    rows: DataFrame
    accept: Column
    evidence: Sequence[str] = ()

    def accepted(self) -> DataFrame:
        """Return the rows to publish, without the diagnostic columns."""
        return self.rows.filter(self.accept).drop(*self.evidence)


@dataclass(frozen=True)
class Resource:
    """A dataset that is loaded into one table.

    Attributes:
        name: The target table name.
        build: Returns the rows. It is called lazily, only when the table is about to be written.
        primary_key: The declared primary key. Checks report on it, but loads don't enforce it.
        partition_by: A column to partition the table by, enabling partition pruning. It becomes the last
            column. It must not contain empty strings, which partition paths can't distinguish from null.
    """

    name: str
    build: Callable[[SparkSession], DataFrame | Screened]
    primary_key: Sequence[str] = ()
    partition_by: str | None = None

    @classmethod
    def of(
        cls, name: str, rows: DataFrame | Screened, primary_key: Sequence[str] = ()
    ) -> Resource:
        """Create a resource from an existing DataFrame or validation result."""
        return cls(name, lambda spark: rows, primary_key)

    @classmethod
    def of_parquet(
        cls, name: str, location: str, primary_key: Sequence[str] = ()
    ) -> Resource:
        """Create a resource from a Parquet file or directory, using its stored schema."""
        return cls(name, lambda spark: spark.read.parquet(location), primary_key)


@dataclass(frozen=True)
class Source:
    """A collection of resources in publish order.

    Attributes:
        resources: The resources, which must have unique names.
        rejects: Input rows not assigned to any resource, to be quarantined with the run.
    """

    resources: Sequence[Resource]
    rejects: DataFrame | None = None

    def __post_init__(self) -> None:
        _require_distinct(resource.name for resource in self.resources)

    def select(self, names: Sequence[str] | None = None) -> list[Resource]:
        """Return the named resources in the given order, or all. Raise on unknown, duplicate or unsafe names."""
        resources_by_name = {resource.name: resource for resource in self.resources}
        names = list(resources_by_name if names is None else names)
        _require_distinct(map(require_safe_name, names))
        if unknown := [name for name in names if name not in resources_by_name]:
            raise InvalidNameError(f"the source has no resource {', '.join(unknown)}")
        return [resources_by_name[name] for name in names]


def _require_distinct(names: Iterable[str]) -> None:
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise InvalidNameError(f"named more than once: {', '.join(duplicates)}")

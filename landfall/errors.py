"""Exception types that callers can catch individually."""

from __future__ import annotations


class LandfallError(Exception):
    """Base class for all landfall exceptions."""


class InvalidNameError(LandfallError, ValueError):
    """A table, namespace or run name is unknown, duplicated or unsafe to use."""


class AlreadyExistsError(LandfallError):
    """The operation would overwrite an existing run, table or file."""


class NotFoundError(LandfallError):
    """A run, namespace or stored table does not exist."""


class IncompleteRunError(LandfallError):
    """A run has no manifest, so its tables may be incomplete."""


class SchemaMismatchError(LandfallError, ValueError):
    """Two tables that must share a schema have different columns."""


class TableLoadError(LandfallError):
    """A run failed to write one of its tables. The run can be resumed using ``run_id``."""

    def __init__(self, run_id: str, table_name: str):
        super().__init__(f"run {run_id} failed while storing {table_name}")
        self.run_id = run_id
        self.table_name = table_name

"""Built-in jobs for a retail dataset.

Each job is a function ``(spark, folder) -> DataFrame`` that reads tables from ``folder`` and passes them
to the library. Jobs that persist output also take a storage ``root``, which defaults to a new folder
under ``spark.checkpoint.dir``. If a job can be expressed in plain SQL, ``sql/<job>.sql`` contains a
reference query in DuckDB's dialect, and the tests check the job's output against it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    "loading",
    "generation",
    "untyped",
    "publishing",
    "inspection",
    "quality",
    "verification",
    "changes",
    "operations",
    "live",
)


def all_jobs() -> dict[str, Job]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: function
        for module in (import_module(f"{__name__}.{name}") for name in JOB_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def get_specification_sql(job_name: str) -> str | None:
    """Return the job's reference SQL, if any. The query expects views named after the input tables."""
    sql_file = resources.files(__name__) / "sql" / f"{job_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and parameters[:2] == [
        "spark",
        "folder",
    ]

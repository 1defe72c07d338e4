"""Load a source: write its tables, register them in order, then write the manifest."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from landfall.errors import IncompleteRunError, NotFoundError, TableLoadError
from landfall.functions.run_ids import new_run_id
from landfall.plans.run import Run, RunSummary
from landfall.plans.run_store import (
    RUN_PREFIX,
    SOURCE_REJECTS,
    CommitRecord,
    RunPlan,
    RunStore,
    dataset_label,
)
from landfall.session import DEFAULT_CONCURRENCY, map_concurrently
from landfall.sources.model import Resource, Source
from landfall.storage import catalog

log = logging.getLogger(__name__)


def load(
    spark: SparkSession,
    source: Source,
    root: str,
    *,
    publish: Sequence[str] | None = None,
    run_id: str | None = None,
    namespace: str | None = None,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> Run:
    """Publish a source as a new run. Tables are registered only after all have been written.

    Args:
        spark: The Spark session.
        source: The source to load.
        root: The storage root, which can hold multiple runs.
        publish: The resources to publish, in order. Defaults to all.
        run_id: An id not yet used under the root. Generated by default.
        namespace: An existing namespace for the tables. By default the run creates ``run_<id>``.
        concurrency: The maximum number of tables written in parallel.

    Raises:
        InvalidNameError: A name is unknown or unsafe. Nothing has been written.
        AlreadyExistsError: The run id, or a name in the namespace, is in use. Nothing has been written.
        TableLoadError: A table failed to load. The run has no manifest, and :func:`resume` can finish it.
    """
    table_names = [resource.name for resource in source.select(publish)]
    store = RunStore(spark, root, run_id or new_run_id())
    store.require_unused()
    if namespace is None:
        catalog.create_namespace(spark, store.name, store.root)
    else:
        catalog.require_available_names(spark, namespace, table_names)
    plan = RunPlan(namespace or store.name, table_names)
    store.claim(plan)
    return _complete_run(store, plan, source, concurrency)


def resume(
    spark: SparkSession,
    source: Source,
    root: str,
    run_id: str,
    *,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> Run:
    """Resume an interrupted run using only its persisted state.

    Committed tables are skipped without evaluating their resources. A completed run is left unchanged.
    """
    store = RunStore(spark, root, run_id)
    if store.is_complete():
        return open_run(spark, root, run_id)
    return _complete_run(store, store.plan(), source, concurrency)


def open_run(spark: SparkSession, root: str, run_id: str) -> Run:
    """Open a completed run for querying, registering any missing catalog entries. No data is copied."""
    store = RunStore(spark, root, run_id)
    plan = store.plan()
    if not store.is_complete():
        raise IncompleteRunError(f"run {run_id} has no manifest")
    _register_tables(store, plan, {name: store.receipt(name) for name in plan.tables})
    return Run(store, plan)


def reopen(spark: SparkSession, root: str, summary: str) -> Run:
    """Call :func:`open_run` using a load's summary output. The load must have created its own namespace."""
    namespace = RunSummary.parse(summary).sandbox_id
    if namespace is None:
        raise NotFoundError("the summary names no namespace; open the run by its id")
    return open_run(spark, root, namespace.removeprefix(RUN_PREFIX))


def _complete_run(
    store: RunStore, plan: RunPlan, source: Source, concurrency: int
) -> Run:
    resources = source.select(plan.tables)
    if source.rejects is not None:
        resources.append(Resource.of(SOURCE_REJECTS, source.rejects))
    results = map_concurrently(
        store.spark, lambda resource: _store(store, resource), resources, concurrency
    )
    commits = dict(zip(plan.tables, results, strict=False))
    _register_tables(store, plan, commits)
    store.complete(commits)
    run = Run(store, plan)
    log.info("run %s is complete: %s", run.run_id, run.summary())
    return run


def _store(store: RunStore, resource: Resource) -> CommitRecord:
    if commit := store.receipt(resource.name):
        log.info("run %s keeps %s", store.run_id, resource.name)
        return commit
    try:
        commit = store.store(
            resource.name, resource.build(store.spark), resource.partition_by
        )
    except Exception as error:
        raise TableLoadError(store.run_id, resource.name) from error
    table = commit.rows
    log.info(
        "run %s wrote %s: %d rows, %d bytes",
        store.run_id,
        resource.name,
        table.row_count,
        table.size_bytes,
    )
    return commit


def _register_tables(
    store: RunStore, plan: RunPlan, commits: dict[str, CommitRecord]
) -> None:
    spark = store.spark
    if not catalog.namespace_exists(spark, plan.namespace):
        catalog.create_namespace(spark, plan.namespace, store.root)
    for name, commit in commits.items():
        location = commit.rows.location
        if not catalog.is_registered_at(spark, plan.namespace, name, location):
            label = dataset_label(store.run_id, name)
            catalog.register_dataset(
                spark, plan.namespace, name, location, label, commit.published_schema
            )

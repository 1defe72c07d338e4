"""Generate, load, publish and verify tables with Spark."""

from landfall.plans.audit import verify_run
from landfall.plans.compare import compare_runs
from landfall.plans.load import load, open_run, reopen, resume
from landfall.plans.run import Run, RunSummary
from landfall.plans.run_store import read_manifests
from landfall.sources.json_source import json_source
from landfall.sources.model import Resource, Screened, Source
from landfall.sources.records import generator_resource, records_table, sharded_records
from landfall.sources.synthetic import demo_source

__all__ = [
    "Resource",
    "Run",
    "RunSummary",
    "Screened",
    "Source",
    "compare_runs",
    "demo_source",
    "generator_resource",
    "json_source",
    "load",
    "open_run",
    "read_manifests",
    "records_table",
    "reopen",
    "resume",
    "sharded_records",
    "verify_run",
]

"""Jobs that monitor and maintain load runs using the run log and manifests."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.jobs.tables import read_table
from landfall.operators import datasets, manifests, run_times, runs

RETENTION = datetime.timedelta(days=30)
MIN_RETAINED_RUNS = 3

# The last hex digit of a run ID is random, so this holds out 25% of the runs.
HOLDOUT_PREDICATE = "right(run_id, 1) IN ('0', '1', '2', '3')"


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each run's expected summary from its manifest entries.

    Returns one row per run with manifest entries: the JSON summary, ordered table names, and total rows
    and bytes.
    """
    return manifests.run_summaries(read_table(spark, folder, "load_manifests"))


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each run by its exit code and last line of stdout, as its caller does.

    Returns each run's ``status``, the start time encoded in its ID and, for ``ok`` runs, the summary
    fields.
    """
    return runs.run_outcomes(read_table(spark, folder, "load_runs"))


def summary_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful runs whose reported tables differ from the tables they published.

    Returns one row per run and position where the summary and manifest differ, with both table
    names.
    """
    return runs.reconcile_summaries(*_read_log_and_manifests(spark, folder))


def partial_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Find partial loads left by failed or lost runs, since published tables are never rolled back.

    Returns one row per run that has manifest entries but no logged success, with its orphaned row and
    byte counts.
    """
    return runs.find_partial_loads(*_read_log_and_manifests(spark, folder))


def latest_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the latest successfully loaded version of each table in each workspace.

    Returns that version's run, label, location and row count, and the number of successful runs that
    published the table.
    """
    return datasets.latest_datasets(*_read_log_and_manifests(spark, folder))


def load_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Track daily load volume and storage growth.

    Returns one row per table name and day. Runs never overwrite each other, so ``stored_bytes`` is the
    cumulative size published under that name.
    """
    return manifests.volume_by_day(read_table(spark, folder, "load_manifests"))


def row_count_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag successful loads whose row count is less than half or more than twice the table's baseline.

    The baseline is the median of the table's previous five loads in the same workspace.
    """
    return datasets.row_count_anomalies(*_read_log_and_manifests(spark, folder))


def schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift between consecutive loads of each table before it breaks downstream readers.

    Returns one row per successful load and column that was added, dropped or changed type, along with
    the run it was compared against.
    """
    return datasets.schema_changes(*_read_log_and_manifests(spark, folder))


def expired_runs(spark: SparkSession, folder: str) -> DataFrame:
    """List runs past the 30-day retention period, excluding each workspace's latest three successful runs.

    Age is measured from the latest finish time in the log. Returns the runs eligible for cleanup and
    their reclaimable bytes; nothing is deleted.
    """
    return runs.expired_runs(
        *_read_log_and_manifests(spark, folder), RETENTION, MIN_RETAINED_RUNS
    )


def approx_run_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compare typical and worst-case run durations across runtimes.

    Returns each runtime's successful run count, with the approximate p50, p90 and p99 and the exact
    maximum duration in seconds.
    """
    return run_times.run_time_quantiles(read_table(spark, folder, "load_runs"))


def predict_run_time(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model to predict load duration from size and runtime, and apply it to a holdout set.

    Returns each holdout run's actual and predicted duration in seconds, which indicate how reliable a
    timeout based on the model would be.
    """
    runs_with_size = run_times.get_runs_with_size(
        *_read_log_and_manifests(spark, folder)
    )
    model = run_times.fit_run_times(runs_with_size.filter(~F.expr(HOLDOUT_PREDICATE)))
    return run_times.predict_run_times(model, runs_with_size.filter(HOLDOUT_PREDICATE))


def _read_log_and_manifests(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "load_runs"), read_table(
        spark, folder, "load_manifests"
    )

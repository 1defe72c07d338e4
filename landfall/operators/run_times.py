"""Run duration statistics and predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import count_rows, quote_identifiers
from landfall.functions.run_ids import started_at
from landfall.operators.manifests import run_totals
from landfall.operators.runs import SUCCEEDED
from landfall.storage.scratch import stage_for_join

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def get_run_durations(runs: DataFrame) -> DataFrame:
    """Return ``actual_seconds`` for each successful run whose ID encodes its start time."""
    seconds = (
        (F.col("finished_at") - started_at("run_id"))
        .cast("decimal(20,6)")
        .cast("double")
    )
    durations = runs.filter(SUCCEEDED).select(
        "run_id", "runtime", seconds.alias("actual_seconds")
    )
    return durations.filter("actual_seconds IS NOT NULL")


def run_time_quantiles(
    runs: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the run count, approximate duration quantiles and maximum duration per runtime.

    Negative durations are caused by clock skew and are excluded.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    runtime_stats = (
        get_run_durations(runs)
        .filter("actual_seconds >= 0")
        .groupBy("runtime")
        .agg(
            count_rows().alias("run_count"),
            F.percentile_approx(
                "actual_seconds", probabilities, QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max("actual_seconds").alias("max_seconds"),
        )
    )
    quantile_exprs = [
        f"quantiles[{i}] AS p{percentile}_seconds"
        for i, percentile in enumerate(percentiles)
    ]
    return runtime_stats.selectExpr(
        "runtime", "run_count", *quantile_exprs, "max_seconds"
    )


def get_runs_with_size(runs: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the durations of runs with a known runtime, along with the ``total_bytes`` they published."""
    return (
        get_run_durations(runs.filter("runtime IS NOT NULL"))
        .join(run_totals(manifests), "run_id", "left")
        .selectExpr(
            "run_id",
            "runtime",
            "ifnull(total_bytes, 0) AS total_bytes",
            "actual_seconds",
        )
    )


def fit_run_times(runs_with_size: DataFrame) -> DataFrame:
    """Fit a least-squares regression of duration on size per runtime: ``fixed_seconds`` and ``seconds_per_byte``.

    If all of a runtime's runs have the same size, the slope is zero and the intercept is their mean duration.
    """
    # Merging partial aggregates can give equal sizes a tiny nonzero variance, so check for that case explicitly.
    slope = "ifnull(IF(min(total_bytes) < max(total_bytes), regr_slope(actual_seconds, total_bytes), NULL), 0)"
    return runs_with_size.groupBy("runtime").agg(
        F.expr(f"avg(actual_seconds) - {slope} * avg(total_bytes) AS fixed_seconds"),
        F.expr(f"{slope} AS seconds_per_byte"),
    )


def predict_run_times(model: DataFrame, loads: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` from each load's ``runtime`` and ``total_bytes``, or null for an unseen runtime.

    There are few runtimes, so the model is broadcast to avoid shuffling the loads by runtime.
    """
    prediction = "fixed_seconds + seconds_per_byte * total_bytes AS predicted_seconds"
    return loads.join(stage_for_join(model), "runtime", "left").selectExpr(
        *quote_identifiers(loads.columns), prediction
    )

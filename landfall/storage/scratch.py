"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.errors import LandfallError
from landfall.session import is_local
from landfall.storage import files
from landfall.storage.parquet import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 8 * 2**20


def scratch_folder(spark: SparkSession) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach."""
    return files.unique_child_path(f"{_checkpoint_root(spark).rstrip('/')}/landfall")


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame in shared storage and read it back.

    The staged data survives executor loss. It also gives Spark accurate size statistics, so it is
    broadcast in a join only if it is small.
    """
    spark = rows.sparkSession
    location = scratch_folder(spark)
    rows.write.parquet(location, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(location)


def stage_for_join(rows: DataFrame) -> DataFrame:
    """:func:`stage` a join input that is expected to be small, and broadcast it if its actual size allows."""
    spark = rows.sparkSession
    return read_for_join(spark, [write_parquet(rows, scratch_folder(spark))])


def read_for_join(spark: SparkSession, parts: Sequence[StoredTable]) -> DataFrame:
    """Read stored tables that share a schema as one DataFrame, with a broadcast hint if their total size is small."""
    df = spark.read.schema(parts[0].schema).parquet(*(part.location for part in parts))
    return broadcast_if_small(
        df,
        sum(part.row_count for part in parts),
        sum(part.size_bytes for part in parts),
    )


def broadcast_if_small(rows: DataFrame, row_count: int, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the row count and size are within the broadcast thresholds."""
    return (
        F.broadcast(rows)
        if row_count <= MAX_BROADCAST_ROWS and size_bytes <= MAX_BROADCAST_BYTES
        else rows
    )


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise LandfallError(
            f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return sc.getCheckpointDir()

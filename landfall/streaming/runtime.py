"""File source, sinks and query execution shared by all streams."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from landfall.session import default_settings, is_local, create_small_dataframe
from landfall.storage import files
from landfall.storage.keyed import KeyedTable

MAX_FILES_PER_BATCH = 1000

# By default Spark ignores files a week older than the newest it has seen, which would often skip backfills.
_UNLIMITED_FILE_AGE = "365000d"

# State grows with the number of keys seen, so keep it off-heap unless the session overrides this.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Stream:
    """A configured streaming query. Restarting it on the same folder resumes from its checkpoint.

    Attributes:
        spark: The session that runs the query.
        writer: The configured writer, with no trigger set.
        result: Reads the output written so far.
    """

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, polling for new files at the given interval."""
        return self._launch(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the stored result."""
        query = self._launch(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _launch(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with temporary session defaults, which it copies at startup."""
        defaults = dict(_ROCKSDB_STATE_CONFIG)
        if is_local(self.spark):
            # Each partition has its own state stores, so Spark's default of 200 would overload a single machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with default_settings(self.spark, defaults):
            return self.writer.trigger(**trigger).start()


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream, regardless of file age."""
    if files.is_file(spark, location):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        folder, _, name = files.qualify_path(spark, location).rpartition("/")
        location = f"{folder}/{{{re.escape(name)}}}"
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.parquet(location)


def create_checkpointed_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    """Create a writer that checkpoints progress and state next to its output, in shared storage."""
    return df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def create_append_stream(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> Stream:
    """Create a stream that appends to the Parquet table ``name``. The file sink commits each batch atomically."""
    spark = df.sparkSession
    location = f"{folder}/{name}"
    writer = (
        create_checkpointed_writer(df, folder)
        .format("parquet")
        .partitionBy(*partition_by)
        .option("path", location)
    )
    return Stream(spark, writer, lambda: spark.read.schema(df.schema).parquet(location))


def create_upsert_stream(
    aggregated_df: DataFrame, folder: str, key: Sequence[str]
) -> Stream:
    """Materialize a streaming aggregation as a keyed table, upserting only the rows each batch changed.

    Writes are idempotent: a batch replayed after a failure upserts the same rows again.
    """
    spark = aggregated_df.sparkSession
    table = KeyedTable(spark, f"{folder}/table", key)
    writer = create_checkpointed_writer(aggregated_df, folder).outputMode("update")
    return Stream(
        spark,
        writer.foreachBatch(lambda batch_df, batch_id: table.upsert(batch_df)),
        lambda: (
            table.read()
            if table.exists()
            else create_small_dataframe(spark, [], aggregated_df.schema)
        ),
    )

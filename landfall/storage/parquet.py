"""The Parquet sink."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.columns import count_rows, quote_identifier
from landfall.storage import files


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a fully written Parquet dataset."""

    location: str
    schema: StructType
    row_count: int
    size_bytes: int

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the dataset using its stored schema."""
        return spark.read.schema(self.schema).parquet(self.location)

    def to_dict(self) -> dict:
        """Serialize to a dict for use in metadata files."""
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_dict(cls, metadata: dict) -> StoredTable:
        """Deserialize a dict produced by :meth:`to_dict`."""
        return cls(**{**metadata, "schema": StructType.fromJson(metadata["schema"])})


def write_parquet(
    rows: DataFrame, location: str, partition_by: str | None = None
) -> StoredTable:
    """Write rows to a new directory as Parquet, counting them during the write.

    If ``partition_by`` is set, the output is partitioned by that column. Rows are rebalanced first,
    so small partitions produce a single file and skewed ones are split across tasks.
    """
    spark = rows.sparkSession
    files.require_absent(spark, location)
    rows, partition_columns = _prepare_partitioning(rows, partition_by)
    counts = _write_with_metrics(
        rows, location, partition_columns, {"rows": count_rows()}
    )
    return StoredTable(
        location, rows.schema, counts["rows"], files.data_bytes(spark, location)
    )


def write_parquet_split(
    rows: DataFrame, location: str, condition: Column, partition_by: str | None = None
) -> tuple[StoredTable, StoredTable]:
    """Split rows by ``condition`` into accepted and rejected directories, in a single write."""
    spark = rows.sparkSession
    files.require_absent(spark, location)
    splits = ("accepted", "rejected")
    rows, partition_columns = _prepare_partitioning(rows, partition_by)
    tagged_df = rows.withColumn(
        "_side", F.when(condition, splits[0]).otherwise(splits[1])
    )
    metrics = {split: F.count_if(F.col("_side") == split) for split in splits}
    counts = _write_with_metrics(
        tagged_df, location, ["_side", *partition_columns], metrics
    )

    def build_stored_table(split: str) -> StoredTable:
        directory = f"{location}/_side={split}"
        files.make_folder(spark, directory)
        return StoredTable(
            directory, rows.schema, counts[split], files.data_bytes(spark, directory)
        )

    return build_stored_table(splits[0]), build_stored_table(splits[1])


def _prepare_partitioning(
    rows: DataFrame, partition_by: str | None
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame with its partition column last, as it is read back, and the columns to partition by."""
    if partition_by is None:
        return rows, []
    partition_column = F.col(quote_identifier(partition_by))
    empty_error = F.raise_error(
        f"{partition_by} holds empty text, which would be read back as null"
    )
    validated_column = (
        F.when(partition_column.cast("string") == "", empty_error)
        .otherwise(partition_column)
        .alias(partition_by)
    )
    data_columns = [
        quote_identifier(name)
        for name in rows.columns
        if name.lower() != partition_by.lower()
    ]
    return rows.select(*data_columns, validated_column).hint(
        "rebalance", partition_column
    ), [partition_by]


def _write_with_metrics(
    rows: DataFrame,
    location: str,
    partition_columns: list[str],
    metrics: dict[str, Column],
) -> dict[str, int]:
    """Write Parquet and return the metrics observed in the write tasks. Spark counts only one attempt per task."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    observed_df.write.parquet(
        location, mode="errorifexists", partitionBy=partition_columns or None
    )
    return observation.get

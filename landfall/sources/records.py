"""Create DataFrames from Python records, supplied as a list or by a generator run on the executors.

Without a schema, columns appear in first-seen order, with types inferred by :mod:`landfall.sources.record_types`.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from landfall.functions.columns import resolve_name_collisions
from landfall.session import as_schema
from landfall.sources.model import Resource
from landfall.sources.record_columns import to_columnar
from landfall.sources.record_types import Columns, Shape, to_typed_array
from landfall.storage.scratch import stage

Record = Mapping[str, Any]
ShardGenerator = Callable[[int], Iterable[Sequence[Record]]]

ARROW_BATCH_ROWS = 4096
MAX_SHARDS_PER_TASK = 1000

_BUFFER_SCHEMA = pa.schema({"records": pa.binary(), "shape": pa.string()})

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def records_table(
    spark: SparkSession,
    records: Sequence[Record],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Create a small DataFrame from in-memory records. Missing fields are null."""
    if schema is None:
        batch = _to_inferred_batch(records, *_struct_types_for_shape(Shape.of(records)))
        schema = from_arrow_schema(batch.schema, prefer_timestamp_ntz=True)
    else:
        schema = as_schema(schema)
        batch = _to_declared_batch(records, to_arrow_schema(schema))
    # Coalesce to avoid small files: Spark would split even three records into three partitions.
    return spark.createDataFrame(pa.Table.from_batches([batch]), schema).coalesce(
        len(records) // ARROW_BATCH_ROWS + 1
    )


def sharded_records(
    spark: SparkSession,
    generator: ShardGenerator,
    shards: int,
    schema: StructType | str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Create a DataFrame by running a record generator on the executors, once per shard.

    Args:
        spark: The Spark session.
        generator: Takes a zero-based shard ID and yields lists of records. It should be
            deterministic, because task retries call it again.
        shards: Number of shards.
        schema: Output schema; undeclared fields raise an error. If omitted, records are generated
            eagerly and staged in shared storage, and the schema is inferred from all values.
        tasks: Number of tasks to distribute the shards across. Defaults to one per cluster core, or more if a
            task would exceed ``MAX_SHARDS_PER_TASK``.
    """
    tasks = tasks or max(
        spark.sparkContext.defaultParallelism, math.ceil(shards / MAX_SHARDS_PER_TASK)
    )
    shards_df = spark.range(0, shards, numPartitions=max(1, min(shards, tasks)))
    if schema is None:
        return _generate_with_inferred_schema(shards_df, generator)
    schema = as_schema(schema)
    arrow_schema = to_arrow_schema(schema)
    return shards_df.mapInArrow(
        lambda batches: (
            _to_declared_batch(chunk, arrow_schema)
            for chunk in _generate_batches(generator, batches)
        ),
        schema,
    )


def generator_resource(
    generator: Callable[..., Iterable[Sequence[Record]]],
    primary_key: Sequence[str] = (),
    shards: int | None = None,
) -> Resource:
    """Wrap a generator of record lists as a resource with the same name and an inferred schema.

    If ``shards`` is set, the generator is called with each shard ID; otherwise it is called once with no arguments.
    Missing primary key fields are added as null columns, so even an empty generator produces a table.
    """

    def build(spark: SparkSession) -> DataFrame:
        if shards is None:
            df = sharded_records(spark, lambda _: generator(), 1)
        else:
            df = sharded_records(spark, generator, shards)
        existing_columns = {name.lower() for name in df.columns}
        missing_keys = [
            name for name in primary_key if name.lower() not in existing_columns
        ]
        return df.withColumns(dict.fromkeys(missing_keys, F.lit(None).cast("string")))

    return Resource(generator.__name__, build, primary_key)


def _generate_with_inferred_schema(
    shards_df: DataFrame, generator: ShardGenerator
) -> DataFrame:
    """Stage records in columnar form, merge the shapes from all tasks, then apply the inferred schema."""

    def serialize_batches(
        shard_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shape = Shape()
        for chunk in _generate_batches(generator, shard_batches):
            chunk_shape, columns = to_columnar(chunk)
            shape.merge(chunk_shape)
            yield pa.record_batch(
                [[cloudpickle.dumps(columns)], [None]], schema=_BUFFER_SCHEMA
            )
        yield pa.record_batch([[None], [shape.to_json()]], schema=_BUFFER_SCHEMA)

    staged_df = stage(
        shards_df.mapInArrow(
            serialize_batches, from_arrow_schema(_BUFFER_SCHEMA)
        ).withColumn("task", F.spark_partition_id())
    )
    merged_shape = Shape()
    shapes_df = (
        staged_df.dropna(subset="shape")
        .groupBy("shape")
        .agg(F.min("task").alias("task"))
    )
    for row in sorted(shapes_df.collect(), key=lambda row: row.task):
        merged_shape.merge(Shape.from_json(row.shape))
    struct_types = _struct_types_for_shape(merged_shape)

    def deserialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_inferred_batch(pickle.loads(chunk.as_buffer()), *struct_types)
            for batch in batches
            for chunk in batch["records"]
        )

    schema = from_arrow_schema(pa.schema(struct_types[1]), prefer_timestamp_ntz=True)
    return staged_df.select("records").dropna().mapInArrow(deserialize_batches, schema)


def _generate_batches(
    generator: ShardGenerator, shard_batches: Iterable[pa.RecordBatch]
) -> Iterator[list[Record]]:
    """Run the generator for each shard and rebatch its output into chunks of up to ``ARROW_BATCH_ROWS``."""
    records = (
        record
        for shard_batch in shard_batches
        for shard_id in shard_batch.column(0).to_pylist()
        for batch in generator(shard_id)
        for record in batch
    )
    while chunk := list(islice(records, ARROW_BATCH_ROWS)):
        yield chunk


def _struct_types_for_shape(shape: Shape) -> tuple[pa.StructType, pa.StructType]:
    """Return two struct types for a shape: one with the source field names, one with names made unique for Spark."""
    if shape.kinds - {"record"}:
        raise TypeError("records must be mappings whose keys are strings")
    source_type = pa.struct(
        {name: field_shape.data_type() for name, field_shape in shape.fields.items()}
    )
    return source_type, _with_unique_names(source_type)


def _with_unique_names(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_list(data_type):
        return pa.list_(_with_unique_names(data_type.value_type))
    if not pa.types.is_struct(data_type):
        return data_type
    names = resolve_name_collisions(field.name for field in data_type)
    return pa.struct(
        {
            name: _with_unique_names(field.type)
            for name, field in zip(names, data_type, strict=True)
        }
    )


def _to_inferred_batch(
    records: Sequence[Record] | Columns,
    source_type: pa.StructType,
    target_type: pa.StructType,
) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        to_typed_array(records, source_type).view(target_type)
    )


def _to_declared_batch(
    records: Sequence[Record], arrow_schema: pa.Schema
) -> pa.RecordBatch:
    if undeclared := set().union(*records).difference(arrow_schema.names):
        raise ValueError(
            f"records have fields outside the schema: {sorted(undeclared)}"
        )
    columns = [
        _safe_cast_array([record.get(field.name) for record in records], field.type)
        for field in arrow_schema
    ]
    return pa.record_batch(columns, schema=arrow_schema)


def _safe_cast_array(values: list, data_type: pa.DataType) -> pa.Array:
    """Build an array, using a safe cast for integers because ``pa.array`` would silently truncate 1.5 to 1."""
    if pa.types.is_integer(data_type):
        return pa.array(values).cast(data_type)
    return pa.array(values, data_type)

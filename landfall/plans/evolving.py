"""Append untyped records with schema evolution: fields may be added, dropped or change type."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from landfall.functions.columns import quote_identifiers, reserve_unique_name
from landfall.session import union_all
from landfall.sources.json_records import FIELDS_COLUMN
from landfall.sources.json_schema import (
    SCALAR_TYPES,
    InferredSchema,
    infer_schema,
    compute_path_stats,
)
from landfall.sources.json_typing import (
    OVERFLOW_COLUMN,
    VALUE_TYPES,
    infer_table,
    main_columns,
    overflow_columns,
    overflow_fields,
    build_typed_table,
    values_as_text,
    values_of_type,
)
from landfall.storage.scratch import stage
from landfall.storage.versioned import VersionedTable


class EvolvingTable:
    """A stored table with the ``carried`` passthrough columns followed by every field seen in any load.

    Each load is stored with its own inferred schema, so an append never rewrites or loses
    existing values. Schemas are merged on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, carried: Sequence[str] = ("record_id",)
    ):
        self.carried = list(carried)
        self.versions = VersionedTable(spark, folder)

    def append(self, raw_df: DataFrame) -> int:
        """Deduplicate and append the input records, and return the number appended."""
        typed_df = infer_table(raw_df, self.carried, keep_kinds=True)
        return self.versions.append(self.versions.latest(), typed_df).row_count

    def read(self, pinned: Mapping[str, DataType] | None = None) -> DataFrame:
        """Return all records, with nulls for fields missing from their load.

        When types conflict across loads, integers widen to doubles and any other mix becomes a string.
        ``pinned`` overrides a field's type and keeps only the values that were written with that type.
        If any load was too wide or deeply nested for its columns, the last column is the overflow map.
        Fields that are pinned or have a column in any load are also populated from the overflow maps.
        """
        pinned = pinned or {}
        load_dfs = self.versions.scans(self.versions.current().segments)
        columns_by_field: dict[str, list[StructField]] = {}
        for df in load_dfs:
            for field, column in main_columns(df.schema).items():
                columns_by_field.setdefault(field, []).append(column)
        inferred_fields = [field for field in columns_by_field if field not in pinned]
        for df in load_dfs:
            for field, column in _overflowed_columns(df, inferred_fields).items():
                columns_by_field[field].append(column)
        types = {
            field: _common_type(columns) for field, columns in columns_by_field.items()
        } | dict(pinned)
        used_names = {name.lower() for name in self.carried}
        column_names = {
            field: reserve_unique_name(field, used_names)
            for field in {**pinned, **types}
        }

        def build_field_column(schema: StructType, field: str) -> Column:
            if field not in pinned and types[field] == StringType():
                return values_as_text(schema, field)
            return values_of_type(schema, field, types[field])

        def build_overflow_column(schema: StructType) -> Column:
            return F.coalesce(
                *quote_identifiers(overflow_columns(schema)),
                F.lit(None).cast("map<string, string>"),
            )

        overflow_names = (
            [reserve_unique_name(OVERFLOW_COLUMN, used_names)]
            if any(overflow_columns(df.schema) for df in load_dfs)
            else []
        )
        return union_all(
            df.select(
                *quote_identifiers(self.carried),
                *(
                    build_field_column(df.schema, field).alias(column_names[field])
                    for field in types
                ),
                *(
                    build_overflow_column(df.schema).alias(name)
                    for name in overflow_names
                ),
            )
            for df in load_dfs
        )


def _overflowed_columns(df: DataFrame, fields: Sequence[str]) -> dict[str, StructField]:
    """Infer column definitions for the ``fields`` that a load stores only in its overflow map."""
    typed_columns = main_columns(df.schema)
    missing_fields = [field for field in fields if field not in typed_columns]
    if not (missing_fields and overflow_columns(df.schema)):
        return {}
    parsed_fields = overflow_fields(df.schema, missing_fields).alias(FIELDS_COLUMN)
    records_df = stage(
        df.select(
            F.lit("").alias("resource"), F.lit(0).alias("record_id"), parsed_fields
        )
    )
    field_stats = (
        compute_path_stats(records_df, depth=0)
        .select("field_name", "field_type", "value_types")
        .collect()
    )
    columns = {
        name: StructField(
            name,
            SCALAR_TYPES.get(field_type, StringType()),
            metadata={VALUE_TYPES: value_types},
        )
        for name, field_type, value_types in field_stats
    }
    if all(row.field_type in SCALAR_TYPES for row in field_stats):
        return columns
    # A nested field stays a string unless a nested type can represent it without loss.
    lossless_fields = [
        field for field in infer_schema(records_df).fields if field.is_whole
    ]
    return columns | main_columns(
        build_typed_table(
            records_df, InferredSchema(lossless_fields, is_whole=True)
        ).schema
    )


def _common_type(columns: Sequence[StructField]) -> DataType:
    """Return a field's common type across loads, ignoring loads in which it was always null."""
    types = {column.dataType for column in columns if column.metadata[VALUE_TYPES]}
    if len(types) == 1:
        return types.pop()
    return DoubleType() if types == {LongType(), DoubleType()} else StringType()

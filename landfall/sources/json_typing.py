"""Convert JSON records to typed columns using an inferred schema.

A mixed-type field is widened to a common type, in which ``7`` and ``"7"`` are indistinguishable.
With ``keep_kinds`` it also gets a side column per type, such as ``ticket__bigint`` and
``ticket__string``. Every column, at any depth, records its source field in its metadata.

Records can be too wide or too deeply nested for a table, for example when IDs are used as keys. The table
then gets regular columns for the common fields, plus an ``_overflow`` map with the JSON text of every field
that those columns may not fully represent. This way no record is rejected and no value is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from landfall.functions import json_cells as cells
from landfall.functions.columns import (
    resolve_name_collisions,
    let,
    quote_identifier,
    quote_identifiers,
    reserve_unique_name,
)
from landfall.functions.json_oversize import PARSER_MAX_DEPTH, PARSER_MAX_NAME_BYTES
from landfall.functions.text import format_json
from landfall.sources.json_records import (
    FIELDS_COLUMN,
    stage_parsed_records,
    with_parsed_fields,
)
from landfall.sources.json_schema import (
    SCALAR_TYPES,
    InferredField,
    InferredSchema,
    infer_schema,
)
from landfall.storage.scratch import stage

SOURCE_FIELD = "source_field"
VALUE_TYPES = "value_types"
OVERFLOW_COLUMN = "_overflow"

_MAX_FIELD_LOOKUPS = 50


def build_typed_table(
    records: DataFrame,
    schema: InferredSchema,
    passthrough_columns: Sequence[str] = (),
    keep_kinds: bool = False,
) -> DataFrame:
    """Select ``passthrough_columns`` followed by a typed column for each parsed field, preserving nesting.

    Spark column names are case-insensitive, so colliding names get a numeric suffix: ``id`` and ``ID``
    become ``id`` and ``ID_2``.
    """
    used_names = {name.lower() for name in passthrough_columns}
    records, values = _cast_fields(records, schema.fields)
    columns = [
        _alias_with_metadata(
            value,
            reserve_unique_name(field.name, used_names),
            field.name,
            field.value_types,
        )
        for field, value in zip(schema.fields, values, strict=True)
    ]
    if keep_kinds:
        mixed_type_fields = [
            field for field in schema.fields if len(field.value_types) > 1
        ]
        columns += [
            column
            for field in mixed_type_fields
            for column in _side_columns(field, used_names)
        ]
    if not schema.is_whole:
        columns.append(
            _overflow(schema).alias(
                reserve_unique_name(OVERFLOW_COLUMN, used_names),
                metadata={OVERFLOW_COLUMN: True},
            )
        )
    return records.select(*quote_identifiers(passthrough_columns), *columns)


def infer_table(
    deliveries: DataFrame,
    passthrough_columns: Sequence[str] = (),
    keep_kinds: bool = False,
) -> DataFrame:
    """Infer a schema from one resource's deduplicated valid records and apply it with :func:`build_typed_table`."""
    records = stage_parsed_records(deliveries, passthrough_columns)
    return build_typed_table(
        records, infer_schema(records), passthrough_columns, keep_kinds
    )


def expand_json(df: DataFrame, column: str, first_seen_by: str) -> DataFrame:
    """Add a typed column for every field found in a JSON string column, preserving all rows.

    ``<column>_state`` holds the parse status: ``parsed``, ``malformed`` or ``missing``.
    """
    (state_column,) = resolve_name_collisions([f"{column}_state"], beside=df.columns)
    parse_state = (
        F.when(F.isnull(quote_identifier(column)), "missing")
        .when(F.isnull(FIELDS_COLUMN), "malformed")
        .otherwise("parsed")
    )
    parsed = stage(with_parsed_fields(df, column)).withColumn(state_column, parse_state)
    return build_typed_table(
        parsed,
        infer_schema(parsed, first_seen_by),
        [*df.columns, state_column],
        keep_kinds=True,
    )


def source_name(column: StructField) -> str:
    """Return the original source field name of a top-level or nested column."""
    return column.metadata.get(SOURCE_FIELD, column.name)


def with_source_names(data_type: DataType) -> DataType:
    """Return the data type with every nested field renamed to its :func:`source_name`."""
    if isinstance(data_type, ArrayType):
        return ArrayType(with_source_names(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(source_name(field), with_source_names(field.dataType))
                for field in data_type
            ]
        )
    return data_type


def main_columns(schema: StructType) -> dict[str, StructField]:
    """Map each source field of a typed table to the column that holds all its values."""
    columns: dict[str, StructField] = {}
    for column in schema:
        if SOURCE_FIELD in column.metadata:
            columns.setdefault(column.metadata[SOURCE_FIELD], column)
    return columns


def overflow_columns(schema: StructType) -> list[str]:
    """Return a list with the name of a typed table's overflow column, or an empty list if it has none."""
    return [column.name for column in schema if OVERFLOW_COLUMN in column.metadata]


def overflow_fields(schema: StructType, names: Sequence[str] | None = None) -> Column:
    """Parse the overflow map into record fields, optionally filtered to ``names``. The map must exist."""
    (column,) = overflow_columns(schema)
    overflow_map = F.col(quote_identifier(column))
    selected = (
        overflow_map
        if names is None
        else F.map_filter(overflow_map, lambda name, _: name.isin(list(names)))
    )
    parsed = F.transform_values(selected, lambda _, text: cells.parse_value(text))
    return F.transform_keys(parsed, lambda name, _: cells.field_key(name))


def values_of_type(schema: StructType, field_name: str, data_type: DataType) -> Column:
    """Return a field's values whose source type is ``data_type``, from a table built with ``keep_kinds``.

    Integers also match double. Values of other types and missing fields yield null. A field without
    its own column is read from the overflow map.
    """
    if overflow_columns(schema) and not _columns_for_field(schema, field_name):
        return let(
            _overflow_cell(schema, field_name),
            lambda cell: _cast_if_type_matches(cell, data_type),
        ).cast(data_type)

    def matches_type(column: StructField) -> bool:
        if column.dataType == StringType():
            return data_type == StringType() and column.metadata[VALUE_TYPES] == [
                "string"
            ]
        return column.dataType == data_type or (column.dataType, data_type) == (
            LongType(),
            DoubleType(),
        )

    matching_columns = [
        quote_identifier(column.name)
        for column in _columns_for_field(schema, field_name)
        if matches_type(column)
    ]
    return F.coalesce(*matching_columns, F.lit(None)).cast(data_type)


def values_as_text(schema: StructType, field_name: str) -> Column:
    """Return a field's strings unchanged and its other values as JSON, from a table built with ``keep_kinds``.

    A field that no column fully represents is read from the overflow map.
    """

    def read_overflow_text() -> Column:
        return (
            let(_overflow_cell(schema, field_name), cells.as_text)
            if overflow_columns(schema)
            else F.lit(None)
        )

    columns = _columns_for_field(schema, field_name)
    if not columns:
        return read_overflow_text().cast("string")
    value = F.col(quote_identifier(columns[0].name))
    data_type = columns[0].dataType
    if isinstance(data_type, StructType | ArrayType):
        return F.coalesce(read_overflow_text(), format_json(value))
    if isinstance(data_type, DoubleType):
        return F.coalesce(
            values_of_type(schema, field_name, LongType()).cast("string"),
            value.cast("string"),
        )
    return value.cast("string")


def _cast_fields(
    records: DataFrame, fields: Sequence[InferredField]
) -> tuple[DataFrame, list[Column]]:
    """Return the DataFrame to select from and a typed column for each field.

    Per-field lookups take quadratic time, so scalar fields are cast in a single pass when there are many.
    """
    scalar_fields = [
        StructField(field.name, field.data_type)
        for field in fields
        if set(field.value_types) <= SCALAR_TYPES.keys()
        and len(field.name.encode()) <= PARSER_MAX_NAME_BYTES
    ]
    if len(scalar_fields) <= _MAX_FIELD_LOOKUPS:
        return records, [_cast_field(field) for field in fields]
    (struct_column,) = resolve_name_collisions(["_scalars"], beside=records.columns)
    positional_names = {
        field.name: f"f{index}" for index, field in enumerate(scalar_fields)
    }
    positional_schema = StructType(
        [
            StructField(positional_names[field.name], field.dataType)
            for field in scalar_fields
        ]
    )
    records = records.withColumn(
        struct_column,
        cells.scalars_as_struct(FIELDS_COLUMN, StructType(scalar_fields)).cast(
            positional_schema
        ),
    )
    return records, [
        (
            F.col(f"{struct_column}.{positional_names[field.name]}")
            if field.name in positional_names
            else _cast_field(field)
        )
        for field in fields
    ]


def _cast_field(field: InferredField) -> Column:
    cell = cells.get_field(FIELDS_COLUMN, field.name)
    if field.data_type == StringType():
        return cells.as_text(cell)
    if not isinstance(field.data_type, StructType | ArrayType):
        return cells.as_type(cell, field.data_type)
    if not field.is_whole:
        cell = F.when(cells.depth(cell) <= PARSER_MAX_DEPTH, cell)
    return cells.as_nested(cell, field.data_type).cast(
        _with_unique_names(field.data_type)
    )


def _overflow(schema: InferredSchema) -> Column:
    fully_typed_names = [field.name for field in schema.fields if field.is_whole]
    cells_by_name = F.transform_keys(
        FIELDS_COLUMN, lambda key, _: cells.field_name(key)
    )
    overflow_cells = F.map_filter(
        cells_by_name, lambda name, _: ~name.isin(fully_typed_names)
    )
    return F.transform_values(
        overflow_cells, lambda _, cell: cells.as_stored_json(cell)
    )


def _overflow_cell(schema: StructType, field_name: str) -> Column:
    (column,) = overflow_columns(schema)
    return cells.parse_value(
        F.try_element_at(quote_identifier(column), F.lit(field_name))
    )


def _cast_if_type_matches(cell: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType | ArrayType):
        return cells.as_nested(cell, with_source_names(data_type))
    return (
        cells.as_type(cell, data_type)
        if data_type in SCALAR_TYPES.values()
        else F.lit(None)
    )


def _columns_for_field(schema: StructType, field_name: str) -> list[StructField]:
    return [
        column for column in schema if column.metadata.get(SOURCE_FIELD) == field_name
    ]


def _side_columns(field: InferredField, used_names: set[str]) -> list[Column]:
    """Build a side column for each scalar type of a mixed-type field.

    A main column of type double already holds exactly the numeric values, so it needs no double side column.
    """
    cell = cells.get_field(FIELDS_COLUMN, field.name)
    columns = []
    for value_type, data_type in SCALAR_TYPES.items():
        if (
            value_type in field.value_types
            and not data_type == field.data_type == DoubleType()
        ):
            name = reserve_unique_name(f"{field.name}__{value_type}", used_names)
            columns.append(
                _alias_with_metadata(
                    cells.as_type(cell, data_type), name, field.name, [value_type]
                )
            )
    return columns


def _alias_with_metadata(
    value: Column, name: str, field_name: str, value_types: Sequence[str]
) -> Column:
    return value.alias(
        name, metadata={SOURCE_FIELD: field_name, VALUE_TYPES: list(value_types)}
    )


def _with_unique_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_unique_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(
                name,
                _with_unique_names(field.dataType),
                metadata={SOURCE_FIELD: field.name},
            )
            for name, field in zip(
                resolve_name_collisions(data_type.names), data_type, strict=True
            )
        ]
    )

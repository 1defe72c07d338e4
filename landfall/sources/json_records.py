"""Parse, deduplicate and validate raw JSON records.

Functions that process JSON lines take a DataFrame of *deliveries* with these columns:

* ``record_id``: a number assigned at ingestion. Rows with the same ID are duplicates of one delivery.
* ``resource``: the name of the resource that produced the record.
* ``payload``: the raw text. It is a valid *record* if it is exactly one JSON object.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from landfall.functions import json_cells as cells
from landfall.functions.columns import (
    evaluate_once,
    resolve_name_collisions,
    quote_identifier,
    quote_identifiers,
)
from landfall.session import as_schema
from landfall.sources.model import Screened
from landfall.storage.scratch import stage

FIELDS_COLUMN = "_fields"

NOT_A_RECORD = "not_a_record"
NOT_A_BATCH = "not_a_batch"
UNKNOWN_RESOURCE = "unknown_resource"

FieldPath = Sequence[str]


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ``record_id``. Duplicates within a partition are dropped before the shuffle."""
    return deliveries.dropDuplicates(["record_id"])


def with_parsed_fields(
    deliveries: DataFrame, payload_column: str = "payload"
) -> DataFrame:
    """Add :data:`FIELDS_COLUMN` with the parsed payload, or null if the payload is not a valid record."""
    return deliveries.withColumn(
        FIELDS_COLUMN,
        evaluate_once(cells.parse_object(quote_identifier(payload_column))),
    )


def filter_valid_records(
    deliveries: DataFrame, payload_column: str = "payload"
) -> DataFrame:
    """Return the rows whose payload is a valid record, with :data:`FIELDS_COLUMN` added."""
    return with_parsed_fields(deliveries, payload_column).filter(
        F.isnotnull(FIELDS_COLUMN)
    )


def stage_parsed_records(
    deliveries: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Stage deduplicated valid records with ``record_id``, :data:`FIELDS_COLUMN` and ``passthrough_columns``.

    Schema inference and casting both read the staged data, so payloads are shuffled and parsed only once.
    """
    output_columns = dict.fromkeys(["record_id", *passthrough_columns, FIELDS_COLUMN])
    return stage(
        filter_valid_records(deduplicate_deliveries(deliveries)).select(
            quote_identifiers(output_columns)
        )
    )


def validate_against_schema(
    deliveries: DataFrame, schema: StructType | str
) -> Screened:
    """Cast each payload to a declared schema and mark nonconforming rows for quarantine.

    Missing and null fields are allowed and undeclared fields are ignored. ``problem`` is ``not_a_record``
    or the name of the first declared field with a type mismatch. Only rejected rows keep their ``payload``.
    These two columns and ``record_id`` get a numeric suffix if their names collide with schema fields.
    """
    schema = as_schema(schema)
    id_column, problem_column, payload_column = resolve_name_collisions(
        ["record_id", "problem", "payload"], beside=schema.names
    )
    typed = with_parsed_fields(deliveries).select(
        "record_id",
        "payload",
        FIELDS_COLUMN,
        F.struct(_cast_declared_fields(schema)).alias("typed"),
    )
    type_mismatches = (
        F.when(
            F.isnull(F.col("typed")[name])
            & F.isnotnull(cells.get_field(FIELDS_COLUMN, name)),
            name,
        )
        for name in schema.names
    )
    rejection_reason = F.coalesce(
        F.when(F.isnull(FIELDS_COLUMN), NOT_A_RECORD), *type_mismatches
    )
    rows = typed.withColumn("problem", rejection_reason).selectExpr(
        "record_id", "typed.*", "problem", "IF(problem IS NULL, NULL, payload)"
    )
    return Screened(
        rows.toDF(id_column, *schema.names, problem_column, payload_column),
        F.isnull(problem_column),
        [problem_column, payload_column],
    )


def explode_batches(batches: DataFrame, schema: StructType | str) -> Screened:
    """Explode ``(batch_id, records)`` rows, where ``records`` is a JSON array, into one typed row per record.

    ``record_no`` is the record's index in its batch. Fields with a type mismatch become null. Non-array
    batches and non-object elements are marked for quarantine, with their text in ``payload``. Metadata
    columns get a numeric suffix if their names collide with schema fields.
    """
    schema = as_schema(schema)
    *lineage_columns, problem_column, payload_column = resolve_name_collisions(
        ["batch_id", "record_no", "problem", "payload"], beside=schema.names
    )
    parsed = (
        batches.dropDuplicates(["batch_id"])
        .select(
            "batch_id",
            "records",
            evaluate_once(cells.parse_array("records")).alias("elements"),
        )
        .filter("elements IS NULL OR size(elements) > 0")
        .selectExpr(
            "batch_id", "elements", "IF(elements IS NULL, records, NULL) AS unreadable"
        )
    )
    elements = parsed.select(
        "batch_id",
        "unreadable",
        F.posexplode_outer("elements").alias("record_no", "element"),
    )
    records = elements.withColumn(
        FIELDS_COLUMN, evaluate_once(cells.as_object("element"))
    )
    is_invalid_batch = F.isnull("record_no")
    is_invalid_element = F.isnull(FIELDS_COLUMN)
    rows = records.select(
        "batch_id",
        "record_no",
        *_cast_declared_fields(schema),
        F.when(is_invalid_batch, NOT_A_BATCH).when(is_invalid_element, NOT_A_RECORD),
        F.when(is_invalid_batch, F.col("unreadable")).when(
            is_invalid_element, cells.as_json("element")
        ),
    )
    return Screened(
        rows.toDF(*lineage_columns, *schema.names, problem_column, payload_column),
        F.isnull(problem_column),
        [problem_column, payload_column],
    )


def build_child_table(
    records: DataFrame,
    list_field: str,
    place: str,
    from_parent: Mapping[str, tuple[FieldPath, DataType]],
    from_element: Mapping[str, tuple[FieldPath, DataType]],
) -> DataFrame:
    """Explode an array field into one row per element, linked to its parent by ``record_id``.

    Args:
        records: The result of :func:`filter_valid_records`.
        list_field: The top-level field containing the array. Non-array values produce no rows.
        place: The name of the output column for the element's zero-based index.
        from_parent: Columns to copy from the parent record, each as a field path and a data type.
        from_element: Columns to extract from the element. Values with a type mismatch become null.
    """
    parents = records.select(
        "record_id",
        *_extract_fields(F.col(FIELDS_COLUMN), from_parent),
        cells.get_field(FIELDS_COLUMN, list_field).alias("_list"),
    )
    elements = parents.select(
        "*", F.posexplode(cells.as_array("_list")).alias(place, "_element")
    )
    parsed = elements.withColumn(
        FIELDS_COLUMN, evaluate_once(cells.as_object("_element"))
    )
    return parsed.select(
        "record_id",
        quote_identifier(place),
        *quote_identifiers(from_parent),
        *_extract_fields(F.col(FIELDS_COLUMN), from_element),
    )


def _cast_declared_fields(schema: StructType) -> list[Column]:
    return [
        cells.as_type(cells.get_field(FIELDS_COLUMN, field.name), field.dataType).alias(
            field.name
        )
        for field in schema
    ]


def _extract_fields(
    fields: Column, column_specs: Mapping[str, tuple[FieldPath, DataType]]
) -> list[Column]:
    columns = []
    for name, ((root_field, *nested_path), data_type) in column_specs.items():
        cell = cells.get_field(fields, root_field)
        for segment in nested_path:
            cell = cells.get_field(cells.as_object(cell), segment)
        columns.append(cells.as_type(cell, data_type).alias(name))
    return columns

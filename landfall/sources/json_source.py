"""Build a source from untyped JSON lines and resource declarations.

Declarations are a DataFrame of ``(resource, position, primary_key)``: the resource name, its
position in the publish order and the names of its primary key fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import count_rows, evaluate_once
from landfall.functions.json_cells import is_object
from landfall.sources.json_records import (
    FIELDS_COLUMN,
    NOT_A_RECORD,
    UNKNOWN_RESOURCE,
    deduplicate_deliveries,
    with_parsed_fields,
)
from landfall.sources.json_schema import compute_path_stats, schema_from_path_stats
from landfall.sources.json_typing import build_typed_table
from landfall.sources.model import Resource, Source
from landfall.storage.catalog import SAFE_NAME
from landfall.storage.scratch import stage


@dataclass(frozen=True)
class JsonSource:
    """A source ready to load, with its routing results and field counts.

    Attributes:
        source: A typed resource for each declared resource with at least one field, plus the rejected rows.
        routed: The deduplicated deliveries, each with its ``table_name`` or ``problem``.
        field_counts: The ``field_count`` of each ``resource`` in the source.
    """

    source: Source
    routed: DataFrame
    field_counts: DataFrame


def declared_keys(declarations: DataFrame) -> DataFrame:
    """Return each declared ``resource`` with its ``position`` and its possibly empty ``key_fields``."""
    return declarations.selectExpr(
        "resource",
        "position",
        "ifnull(array_compact(primary_key), array()) AS key_fields",
    )


def route_deliveries(
    deliveries: DataFrame, declarations: DataFrame, is_record: Column | None = None
) -> DataFrame:
    """Tag each delivery with either its target ``table_name`` or a rejection reason in ``problem``.

    A resource whose name isn't a safe table name is treated as unknown even if it is declared. Callers
    that have already parsed the payloads can pass ``is_record`` to avoid validating them again.
    """
    is_record = is_object("payload") if is_record is None else is_record
    valid_declarations = declarations.filter(
        F.col("resource").rlike(rf"\A{SAFE_NAME.pattern}\z")
    )
    tables = valid_declarations.select(F.col("resource").alias("table_name")).distinct()
    rejection_reason = F.when(F.isnull("table_name"), UNKNOWN_RESOURCE).when(
        ~is_record, NOT_A_RECORD
    )
    return (
        deliveries.join(tables, F.col("resource") == F.col("table_name"), "left")
        .withColumn("problem", evaluate_once(rejection_reason))
        .withColumn("table_name", F.expr("IF(problem IS NULL, table_name, NULL)"))
    )


def json_source(deliveries: DataFrame, declarations: DataFrame) -> JsonSource:
    """Route deliveries by resource and infer each resource's schema from all its records.

    Records are parsed once and staged partitioned by table, so each table reads only its own partition.
    A resource's schema is collected lazily, when its table is written.
    """
    parsed = route_deliveries(
        with_parsed_fields(deduplicate_deliveries(deliveries)),
        declarations,
        F.isnotnull(FIELDS_COLUMN),
    )
    is_accepted = F.isnull("problem")
    column_overrides = {
        FIELDS_COLUMN: F.when(is_accepted, F.col(FIELDS_COLUMN)),
        "payload": F.when(~is_accepted, F.col("payload")),
    }
    routed = stage(parsed.withColumns(column_overrides), partition_by="table_name")
    path_stats = stage(compute_path_stats(routed.filter("table_name IS NOT NULL")))
    field_counts = (
        path_stats.filter("size(path) = 0")
        .groupBy("resource")
        .agg(count_rows().alias("field_count"))
    )

    def build_resource(declaration: Row) -> Resource:
        def build_table(spark: SparkSession) -> DataFrame:
            schema = schema_from_path_stats(
                path_stats.filter(F.col("resource") == declaration.resource)
            )
            return build_typed_table(
                routed.filter(F.col("table_name") == declaration.resource), schema
            )

        return Resource(declaration.resource, build_table, declaration.key_fields)

    # Collects only one row per table that the run will publish.
    tables = declared_keys(declarations).join(field_counts, "resource").collect()
    tables.sort(key=lambda table: (table.position, table.resource))
    rejects = routed.filter("table_name IS NULL").drop("table_name", FIELDS_COLUMN)
    return JsonSource(
        Source(list(map(build_resource, tables)), rejects),
        routed.drop(FIELDS_COLUMN),
        field_counts,
    )

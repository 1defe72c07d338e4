"""Finding the fields of untyped records, and their types, from every record there is."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from landfall.functions import json_cells as cells
from landfall.functions.columns import quote_identifier
from landfall.functions.json_oversize import PARSER_MAX_NAME_BYTES
from landfall.operators.series import OrderedSeries
from landfall.sources.json_paths import flatten_nested_values
from landfall.sources.json_records import (
    FIELDS_COLUMN,
    filter_valid_records,
    deduplicate_deliveries,
)
from landfall.storage.scratch import stage

# No table can have arbitrarily many or deep columns. What lies beyond these sizes is kept as JSON text.
TYPED_PATHS = 10_000
MAX_TYPED_DEPTH = 64
# With more than TYPED_PATHS paths, most names are data. Then only this many, the most used, are worth columns.
COMMON_PATHS = 500

SCALAR_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}

# A field's type from the set of its values' types: numbers widen, and any other mixture is text.
COMMON_TYPE_EXPR = """
    CASE WHEN size(value_types) = 1 THEN value_types[0]
         WHEN value_types = array('bigint', 'double') THEN 'double'
         ELSE 'string' END
"""


@dataclass(frozen=True)
class InferredField:
    """A top-level field of some records.

    Attributes:
        name: The field's name, exactly as written.
        data_type: A type for its values.
        value_types: What its non-null values are: keys of ``SCALAR_TYPES``, ``struct`` or ``array``.
        is_whole: Whether that type surely holds all of every value.
    """

    name: str
    data_type: DataType
    value_types: tuple[str, ...]
    is_whole: bool


@dataclass(frozen=True)
class InferredSchema:
    """The fields that become columns, in first-seen order, and whether those columns hold everything."""

    fields: Sequence[InferredField]
    is_whole: bool


def describe_fields(deliveries: DataFrame) -> DataFrame:
    """List each resource's fields in first-seen order, with their type and number of values."""
    named = deliveries.filter("resource IS NOT NULL").select(
        "record_id", "resource", "payload"
    )
    fields = compute_path_stats(
        filter_valid_records(deduplicate_deliveries(named)), depth=0
    )
    numbered = (
        OrderedSeries.of_long(fields, ["resource"], ["first_seen"])
        .with_running_total("number", F.lit(1))
        .rows()
    )
    return numbered.selectExpr(
        "resource",
        "field_name",
        "int(number - 1) AS position",
        "field_type",
        "value_count",
    )


def infer_schema(
    records: DataFrame, first_seen_by: str = "record_id"
) -> InferredSchema:
    """The schema of all rows that have parsed :data:`~landfall.sources.json_records.FIELDS`."""
    numbered = records.select(
        F.lit("").alias("resource"),
        F.col(quote_identifier(first_seen_by)).alias("record_id"),
        FIELDS_COLUMN,
    )
    return schema_from_path_stats(compute_path_stats(numbered))


def compute_path_stats(records: DataFrame, depth: int = MAX_TYPED_DEPTH) -> DataFrame:
    """One row per resource, field and ``path`` into that field, with the types and number of the values there.

    Each task sums up its own records, so no value is shuffled.
    """
    fields = records.select(
        "resource",
        "record_id",
        F.posexplode(FIELDS_COLUMN).alias("place", "key", "value"),
    )
    values = fields.select(
        "resource",
        "record_id",
        "place",
        "key",
        F.inline(flatten_nested_values(F.col("value"), depth)),
    )
    return (
        values.groupBy(
            "resource",
            "key",
            "path",
            "place",
            cells.infer_cell_type("cell").alias("value_type"),
        )
        .agg(
            F.expr("min(record_id) AS record_id"), F.expr("count(cell) AS value_count")
        )
        .groupBy("resource", cells.field_name("key").alias("field_name"), "path")
        .agg(
            F.expr("min(struct(record_id, place)) AS first_seen"),
            F.expr("array_sort(collect_set(value_type)) AS value_types"),
            F.expr("sum(value_count) AS value_count"),
        )
        .withColumn("field_type", F.expr(COMMON_TYPE_EXPR))
    )


def schema_from_path_stats(census: DataFrame) -> InferredSchema:
    """The schema for one resource's part of a :func:`path_census`."""
    found = census.orderBy(
        F.desc("value_count"), F.size("path"), "first_seen", "path"
    ).take(TYPED_PATHS + 1)
    has_all_paths = len(found) <= TYPED_PATHS
    children: dict[tuple, list[Row]] = defaultdict(list)
    oversize = set()
    for row in found if has_all_paths else found[:COMMON_PATHS]:
        has_long_name = (
            bool(row.path)
            and len((row.path[-1] or "").encode()) > PARSER_MAX_NAME_BYTES
        )
        if has_long_name or len(row.path) == MAX_TYPED_DEPTH:
            oversize.add(row.field_name)
        if not has_long_name:
            children[(row.field_name, *row.path)[:-1]].append(row)

    def data_type(row: Row) -> DataType:
        """Parquet has no struct without fields, and nothing is known of what lies below the census."""
        inner = children[row.field_name, *row.path]
        if row.field_type == "array" and len(row.path) < MAX_TYPED_DEPTH:
            return ArrayType(data_type(inner[0]) if inner else StringType())
        if row.field_type == "struct" and inner:
            by_name = sorted(inner, key=lambda part: part.path[-1])
            return StructType(
                [StructField(part.path[-1], data_type(part)) for part in by_name]
            )
        return SCALAR_TYPES.get(row.field_type, StringType())

    def field(row: Row) -> InferredField:
        is_whole = row.field_type in SCALAR_TYPES or (
            has_all_paths and row.field_name not in oversize
        )
        return InferredField(
            row.field_name, data_type(row), tuple(row.value_types), is_whole
        )

    fields = [field(row) for row in sorted(children[()], key=_first_seen_sort_key)]
    return InferredSchema(
        fields, has_all_paths and all(each.is_whole for each in fields)
    )


def detect_schema_drift(
    deliveries: DataFrame, period: Column, period_name: str = "period"
) -> DataFrame:
    """List the fields whose kinds of value differ from those in the resource's previous period.

    ``period`` must sort by time; rows where it is null are left out. The records are read once,
    and each task passes on only the distinct fields and kinds that it saw.
    """
    dated = deliveries.select("resource", period.alias("period"), "payload").dropna(
        subset=["resource", "period"]
    )
    # The outer explode keeps the period of a record without fields.
    exploded = filter_valid_records(dated).select(
        "resource", "period", F.explode_outer(FIELDS_COLUMN).alias("key", "cell")
    )
    seen = exploded.select(
        "resource", "period", "key", cells.kind("cell").alias("kind")
    ).distinct()
    joined_kinds = F.expr(
        "nullif(array_join(array_sort(collect_set(kind)), ','), '') AS kinds"
    )
    kinds = stage(seen.groupBy("resource", "period", "key").agg(joined_kinds))
    in_order = Window.partitionBy("resource").orderBy("period")
    periods = (
        kinds.select("resource", "period")
        .distinct()
        .select("*", F.lag("period").over(in_order).alias("previous"))
        .select("*", F.lead("period").over(in_order).alias("next"))
    )
    # A period's kinds are its own "after" and the next period's "before".
    sides = kinds.join(periods, ["resource", "period"]).selectExpr(
        "resource",
        "key",
        """stack(2, IF(previous IS NULL, NULL, period), NULL, kinds,
                    next, kinds, NULL) AS (compared, before, after)""",
    )
    return (
        sides.filter("compared IS NOT NULL")
        .groupBy(
            "resource",
            F.col("compared").alias(period_name),
            cells.field_name("key").alias("field_name"),
        )
        .agg(F.max("before").alias("kinds_before"), F.max("after").alias("kinds_after"))
        .filter("kinds_before IS DISTINCT FROM kinds_after")
        .selectExpr(
            "resource",
            quote_identifier(period_name),
            "field_name",
            """CASE WHEN kinds_before IS NULL THEN 'added'
                    WHEN kinds_after IS NULL THEN 'dropped'
                    ELSE 'retyped' END AS change""",
            "kinds_before",
            "kinds_after",
        )
    )


def _first_seen_sort_key(field: Row) -> tuple:
    record_id, place = field.first_seen
    return record_id is not None, record_id, place, field.field_name

"""Jobs for JSON profiling, schema inference and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from landfall.jobs.tables import PRIMARY_KEY, PURCHASES_SCHEMA, publish, read_table
from landfall.operators.nested import profile_paths
from landfall.plans.evolving import EvolvingTable
from landfall.sources import json_schema
from landfall.sources.json_paths import describe_paths
from landfall.sources.json_records import (
    build_child_table,
    stage_parsed_records,
    deduplicate_deliveries,
    validate_against_schema,
    explode_batches,
)
from landfall.sources.json_source import json_source
from landfall.sources.json_typing import (
    expand_json,
    infer_table,
    build_typed_table,
    values_as_text,
    values_of_type,
)
from landfall.sources.model import Resource, Source
from landfall.storage.scratch import scratch_folder

DECLARED_PURCHASES_SCHEMA = (
    "id bigint, customer_id bigint, inventory_id bigint, quantity bigint, date date"
)

# The shop's records are loaded every two months. Records without a timestamp go into the last load.
LOAD_NUMBER_SQL = """
    CASE WHEN emitted_at < TIMESTAMP_NTZ '2025-03-01' THEN 1
         WHEN emitted_at < TIMESTAMP_NTZ '2025-05-01' THEN 2
         ELSE 3 END
"""
LOAD_NUMBERS = (1, 2, 3)


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each resource's schema from all of its records, without sampling.

    Returns one row per resource and field, with the column position, the data type and the number of
    records that have a value for it.
    """
    return json_schema.describe_fields(read_table(spark, folder, "raw_records"))


def infer_nested_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every JSON path, at any depth, to help decide which fields to flatten.

    Returns one row per resource, path and JSON type, with the number of values and the number of records
    that contain them.
    """
    return describe_paths(read_table(spark, folder, "raw_records"))


def field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect month-over-month schema drift: added fields, removed fields and type changes.

    Each month is compared with the resource's most recent earlier month that has records. Returns the
    ``change`` with the JSON types before and after it.
    """
    month = F.expr("substr(string(date(emitted_at)), 1, 7)")
    return json_schema.detect_schema_drift(
        read_table(spark, folder, "raw_records"), month, "month"
    )


def infer_records(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the refunds with inferred types, and read back the fields that accounting uses.

    Returns one row per record. A value of an unexpected type, such as a quoted id, is null in the result
    but preserved in the published table.
    """
    typed_df = infer_table(
        _read_raw_records(spark, folder, "refunds"), ["record_id"], keep_kinds=True
    )
    refunds = publish(
        spark, root, Source([Resource.of("refunds", typed_df, ["record_id"])])
    ).table("refunds")
    types = {
        "id": LongType(),
        "purchase_id": LongType(),
        "amount": DoubleType(),
        "approved": BooleanType(),
    }
    return refunds.select(
        "record_id",
        *(
            values_of_type(refunds.schema, name, data_type).alias(name)
            for name, data_type in types.items()
        ),
        *(
            values_as_text(refunds.schema, name).alias(name)
            for name in ("ticket", "reason", "auditor")
        ),
    )


def expand_json_column(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the JSON properties of events into columns, keeping events with malformed properties.

    Returns each event with its property ``k``, if it is an integer, and a ``props_state`` that indicates
    whether the properties could be parsed.
    """
    events = expand_json(
        read_table(spark, folder, "events"), "props", first_seen_by="event_id"
    )
    k = values_of_type(events.schema, "k", LongType()).alias("k")
    return events.select("event_id", "user_id", "event_type", k, "props_state")


def load_json_source(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish a typed table for each declared resource, and report counts covering every input record.

    Returns one row per resource name seen, declared or not, with its publication status, its loaded and
    quarantined record counts, and its field count.
    """
    inferred = json_source(
        read_table(spark, folder, "raw_records"),
        read_table(spark, folder, "source_resources"),
    )
    publish(spark, root, inferred.source)
    return (
        inferred.routed.groupBy("resource")
        .agg(
            F.expr("count(table_name) AS loaded_rows"),
            F.expr("count(problem) AS rejected_rows"),
        )
        .join(inferred.field_counts, "resource", "left")
        .selectExpr(
            "resource",
            "field_count IS NOT NULL AS published",
            "loaded_rows",
            "rejected_rows",
            "int(ifnull(field_count, 0)) AS field_count",
        )
    )


def load_json_then_inspect(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the shipment records with inferred types, and profile the resulting nested columns.

    Returns one row per path in the published table, with its stored type, its value count and, for numeric
    values, their range.
    """
    typed_df = infer_table(read_table(spark, folder, "shipment_records"), ["record_id"])
    run = publish(
        spark, root, Source([Resource.of("shipments", typed_df, ["record_id"])])
    )
    return profile_paths(run.table("shipments"), bookkeeping=["record_id"])


def load_record_batches(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Explode batches of purchases and publish them as one table, quarantining unparseable input.

    Returns the published table, where ``batch_id`` and ``record_no`` trace each purchase to its source.
    """
    batches = read_table(spark, folder, "record_batches").filter(
        "resource = 'purchases'"
    )
    purchases = Resource.of(
        "purchases", explode_batches(batches, PURCHASES_SCHEMA), PRIMARY_KEY
    )
    return publish(spark, root, Source([purchases])).table("purchases")


def load_declared_schema(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    schema: str = DECLARED_PURCHASES_SCHEMA,
) -> DataFrame:
    """Publish the purchases that match a declared schema, and return every record with its validation result.

    ``problem`` is null for a published record. For a quarantined record it is ``not_a_record`` or the
    first field that fails validation.
    """
    validated = validate_against_schema(
        deduplicate_deliveries(_read_raw_records(spark, folder, "purchases")), schema
    )
    run = publish(
        spark, root, Source([Resource.of("purchases", validated, PRIMARY_KEY)])
    )
    _, payload_col = validated.evidence
    return run.audit_trail("purchases").drop(payload_col)


def unnest_child_table(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish shipments and a flattened child table of their parcels, and return the child table.

    Each row has the parent shipment's ``record_id``, id and city, plus the parcel's position, code and
    weight. Parcels nested inside other parcels are not flattened and remain in the shipments table.
    """
    records = stage_parsed_records(_read_raw_records(spark, folder, "shipments"))
    shipments = build_typed_table(
        records, json_schema.infer_schema(records), ["record_id"]
    )
    parcels = build_child_table(
        records,
        list_field="parcels",
        place="parcel_no",
        from_parent={
            "shipment_id": (["id"], LongType()),
            "city": (["address", "city"], StringType()),
        },
        from_element={
            "code": (["code"], StringType()),
            "weight": (["weight"], DoubleType()),
        },
    )
    source = Source(
        [
            Resource.of("shipments", shipments, ["record_id"]),
            Resource.of("shipment_parcels", parcels, ["record_id", "parcel_no"]),
        ]
    )
    return publish(spark, root, source).table("shipment_parcels")


def append_new_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Append three loads of purchases to one table with schema evolution, and read the drifting fields.

    Returns each record with its load number, till, channel and discount. Values that are missing or have
    the wrong type are null.
    """
    deliveries = _read_raw_records(spark, folder, "purchases").withColumn(
        "load_no", F.expr(LOAD_NUMBER_SQL)
    )
    table = EvolvingTable(
        spark, scratch_folder(spark), carried=["record_id", "load_no"]
    )
    for load_no in LOAD_NUMBERS:
        table.append(deliveries.filter(F.col("load_no") == load_no))
    drifting_fields = {
        "till": LongType(),
        "channel": StringType(),
        "discount": DoubleType(),
    }
    return table.read(pinned=drifting_fields).select(
        "record_id", "load_no", *drifting_fields
    )


def _read_raw_records(spark: SparkSession, folder: str, resource: str) -> DataFrame:
    return read_table(spark, folder, "raw_records").filter(
        F.col("resource") == resource
    )
